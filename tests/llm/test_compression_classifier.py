import zlib

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.compression_classifier import fit_classifier, score_documents
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_documents_df, prose


def labels(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id long, quality int")


def spam(seed, n_words):
    """Generate synthetic low-quality text."""
    return prose(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def scores(spark, sample_folder):
    return collect_sorted_rows(queries.quality_scores(spark, sample_folder))


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_folder, scores):
    labels_by_id = dict(
        collect_rows(
            spark.read.parquet(f"{sample_folder}/labels.parquet"), "doc_id", "quality"
        )
    )
    for doc_id, held_out, score, predicted in scores:
        assert (held_out, predicted) == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0,
            score >= 0.3,
        )
    holdout = [
        (labels_by_id[doc_id], score)
        for doc_id, held_out, score, _ in scores
        if held_out and doc_id in labels_by_id
    ]
    assert sum(label == (score >= 0.3) for label, score in holdout) >= 0.95 * len(
        holdout
    )
    assert sum((label - score) ** 2 for label, score in holdout) <= 0.04 * len(holdout)


def test_held_out_labels_do_not_affect_scores(spark, sample_folder, scores, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    flipped_labels_df = spark.read.parquet(
        f"{sample_folder}/labels.parquet"
    ).withColumn("quality", flipped_label)
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scores


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    corpus = make_documents_df(
        spark, [(prose if i % 2 else spam)(i, 150) for i in range(60)] + EDGE_CASE_TEXTS
    )
    label_rows = [(i, i % 2) for i in range(62)] + [
        (1, 1),
        (None, 1),
        (62, None),
        (999, 0),
    ]
    model = fit_classifier(
        corpus.withColumn("quality", F.lit(1)), labels(spark, label_rows)
    )
    rows = [
        (0, prose(99, 200_000)),
        (1, prose(98, 300) + spam(99, 200_000)),
        *[(None, text) for text in EDGE_CASE_TEXTS * 2],
    ]
    input_df = documents(spark, rows).withColumn("score", F.lit("x"))
    doc_scores = [
        score for (score,) in collect_rows(score_documents(input_df, model), "score")
    ]
    assert doc_scores[0] > 0.7 > 0.3 > doc_scores[1]
    assert all(0 <= score <= 1 for score in doc_scores)
    assert (
        doc_scores[2] == doc_scores[3]
        and doc_scores[2 : 2 + len(EDGE_CASE_TEXTS)]
        == doc_scores[2 + len(EDGE_CASE_TEXTS) :]
    )


def test_too_few_labels_fall_back_to_smoothed_prior(spark):
    corpus = make_documents_df(spark, ["some text", "more text"])
    assert (
        collect_rows(
            score_documents(
                corpus, fit_classifier(corpus, labels(spark, [(0, 1), (1, 1)]))
            ),
            "score",
        )
        == [(pytest.approx(0.75),)] * 2
    )
    assert (
        score_documents(corpus, fit_classifier(corpus, labels(spark, [(0, 1), (1, 0)])))
        .dropna()
        .count()
        == 2
    )
    empty_df = make_documents_df(spark, [])
    assert (
        score_documents(empty_df, fit_classifier(empty_df, labels(spark, []))).collect()
        == []
    )
