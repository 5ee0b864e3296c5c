import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import mixing, queries
from orderloom.llm.mixing import FixedShares, TemperatureShares
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import has_efficient_native_plan

DOCUMENT_SCHEMA = (
    "doc_id long, text string, source string, lang string, topic string, n_tokens long"
)
TARGETS = {
    "source": FixedShares({"web": 2, "books": 1, "code": 1}),
    "lang": FixedShares({"en": 0.7, "de": 0.3}),
    "topic": TemperatureShares(0),
}


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(10), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "code", "spam"], [70, 15, 10, 5])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                rng.choice(["art", "art", "law"]),
                rng.randint(1, 200),
            )
        )
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def compute_token_shares(mixed_pdf, group_column, weight_column):
    token_totals = (
        (mixed_pdf["n_tokens"] * mixed_pdf[weight_column])
        .groupby(mixed_pdf[group_column])
        .sum()
    )
    return (token_totals / token_totals.sum()).to_dict()


def test_largest_feasible_sample_matches_all_target_marginals(corpus):
    mixed_df = mixing.mix_documents(corpus, TARGETS)
    mixed_pdf = mixed_df.toPandas()
    for weight_column, tolerance in (("probability", 2e-4), ("selected", 0.025)):
        assert compute_token_shares(
            mixed_pdf, "source", weight_column
        ) == pytest.approx(dict(web=0.5, books=0.25, code=0.25, spam=0), abs=tolerance)
        assert compute_token_shares(mixed_pdf, "lang", weight_column) == pytest.approx(
            dict(en=0.7, de=0.3), abs=tolerance
        )
        assert compute_token_shares(mixed_pdf, "topic", weight_column) == pytest.approx(
            dict(art=0.5, law=0.5), abs=tolerance
        )
    assert mixed_pdf["probability"].max() == 1
    assert has_efficient_native_plan(mixed_df)


def test_token_budget_fully_samples_small_strata_and_redistributes_shortfall(spark):
    strata = [("a", "x", 1000), ("a", "y", 100), ("b", "x", 100), ("b", "y", 1)]
    df = create_literal_df(
        spark,
        [(i, "", source, lang, "", n) for i, (source, lang, n) in enumerate(strata)],
        DOCUMENT_SCHEMA,
    )
    targets = {
        "source": FixedShares({"a": 3, "b": 1}),
        "lang": FixedShares({"x": 3, "y": 1}),
    }
    mixed_df = mixing.mix_documents(df, targets, token_budget=200)
    expected = [0.101, 0.49, 0.49, 1.0]
    assert [
        row[1] for row in collect_sorted_rows(mixed_df, "doc_id", "probability")
    ] == pytest.approx(expected, abs=1e-3)


def test_sampling_depends_on_seed_but_not_on_query_plan(corpus, monkeypatch):
    mixture = mixing.fit_mixture(corpus, {"source": TemperatureShares(0.5)})
    baseline = collect_sorted_rows(mixing.sample_documents(corpus, mixture))
    assert baseline != collect_sorted_rows(
        mixing.sample_documents(corpus, mixture, seed=1)
    )
    monkeypatch.setattr(mixing, "_BROADCAST_BYTES", 0)
    assert baseline == collect_sorted_rows(
        mixing.sample_documents(corpus.repartition(5), mixture)
    )


def test_contradictory_targets_are_reported(spark):
    df = create_literal_df(
        spark, [(0, "", "a", "x", "", 5), (1, "", "b", "y", "", 5)], DOCUMENT_SCHEMA
    )
    mixture = mixing.fit_mixture(
        df,
        {
            "source": FixedShares({"a": 9, "b": 1}),
            "lang": FixedShares({"x": 1, "y": 1}),
        },
    )
    assert mixture.error == pytest.approx(0.4)


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(1, "", None, None, None, 10)] * 2 + [
        (None, None, "a", "", "", 5),
        (2, "", "b", "", "", None),
    ]
    df = create_literal_df(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["probability", "_cell", "cell"], F.lit("x"))
    )
    mixed_df = mixing.mix_documents(df, {"source": TemperatureShares(0)})
    actual = collect_sorted_rows(mixed_df, "doc_id", "probability", "_cell", "selected")
    assert [row[:3] for row in actual] == [
        (None, 1.0, "x"),
        (1, 0.25, "x"),
        (1, 0.25, "x"),
        (2, 0.0, "x"),
    ]
    assert actual[0][3] and actual[1] == actual[2] and not actual[3][3]
    assert (
        mixing.mix_documents(
            create_literal_df(spark, [], DOCUMENT_SCHEMA), TARGETS
        ).collect()
        == []
    )


def test_sample_corpus_matches_temperature_scaled_targets(spark, sample_folder):
    mixed_pdf = queries.source_mix(spark, sample_folder).toPandas()
    for column, target in queries.MIX_TARGETS.items():
        target_weights = mixed_pdf.groupby(column)["n_tokens"].sum() ** target.exponent
        assert compute_token_shares(mixed_pdf, column, "probability") == pytest.approx(
            (target_weights / target_weights.sum()).to_dict(), abs=2e-4
        )
