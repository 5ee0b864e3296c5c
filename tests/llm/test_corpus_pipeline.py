import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.piece_dropout import decode_documents
from orderloom.llm.tables import materialize_to_disk
from orderloom.llm.tokenizing import vocabulary_path
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "all rights are reserved"


@pytest.fixture(scope="module")
def outputs(spark):
    texts = {i: f"{prose(i, 80)}\n{FOOTER}" for i in range(200)}
    texts |= {
        200: texts[3],
        201: prose(4, 80) + " indeed",
        202: prose(900, 80).replace(" ", " ### "),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (i, text, ("en", None)[i % 2], "rare" if i % 5 == 0 else "common", None)
        for i, text in texts.items()
    ]
    extra_columns = dict.fromkeys(
        ["kept", "n_lines", "topic", "selected", "_document"], F.lit("own")
    )
    stage_outputs = {
        "input": create_literal_df(spark, rows + rows[:2], DOCUMENT_SCHEMA).withColumns(
            extra_columns
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize_to_disk(
            stage(spark, list(stage_outputs.values())[-1], "unused")
        )
    return stage_outputs


def collect_texts_by_id(df):
    return dict(collect_rows(df, "doc_id", "text"))


def test_each_stage_produces_expected_output(outputs):
    assert set(collect_texts_by_id(outputs["quality_rules"])) == set(range(202))
    deduplicated_texts = collect_texts_by_id(outputs["line_dedup"])
    assert set(deduplicated_texts) == set(range(202)) - {200}
    assert [
        doc_id for doc_id, text in deduplicated_texts.items() if FOOTER in text
    ] == [0]
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_rows(outputs["line_dedup"], "text", "n_chars")
    )
    assert sorted(collect_rows(outputs["jaccard_join"], "doc_id")) == [
        (i,) for i in range(200)
    ]
    source_counts = dict(
        collect_rows(outputs["source_mixing"].groupBy("source").count())
    )
    assert source_counts["rare"] / 40 > source_counts["common"] / 160 > 0.3
    decoded_df = decode_documents(
        outputs["sentencepiece"], vocabulary_path(queries.PIECE_MODEL)
    )
    assert collect_texts_by_id(decoded_df) == collect_texts_by_id(
        outputs["source_mixing"]
    )


def test_stages_preserve_input_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert {row[5:] for row in collect_rows(outputs[name])} == {("own",) * 5}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
