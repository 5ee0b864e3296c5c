import random
from collections import Counter

from pyspark.sql import functions as F

from orderloom.llm import quality_rules, queries, text_measures
from orderloom.llm.columns import null_to_empty
from orderloom.llm.quality_rules import Rule
from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
    has_efficient_native_plan,
    words_of,
)


def brute_force(text):
    words, text = words_of(text), text or ""
    lines = [line for line in text.split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_brute_force(spark):
    rng = random.Random(4)
    fragments = ["a", "A", "b", "#", "é😀", " ", " ", " ", "\n", "\r", " "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(500)
    ] + EDGE_CASE_TEXTS
    # The long text has enough trigrams to cause several 32-bit hash collisions.
    texts += [
        "a a a",
        "a a a a",
        "ab c d a bc d",
        " ".join(f"w{i % 199_990}" for i in range(200_000)),
    ]
    metrics_df = make_documents_df(spark, texts).select(
        "doc_id", text_measures.text_metrics(null_to_empty("text")).alias("counts")
    )
    assert [
        row[1:] for row in collect_sorted_rows(metrics_df, "doc_id", "counts.*")
    ] == [brute_force(text) for text in texts]


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean = prose(0, 80)
    # Synthetic low-quality texts, each with one type of defect.
    texts_by_rule = {
        "few_words": prose(0, 49),
        "repeated_phrases": f"{clean} {clean}",
        "symbols": clean.replace(" ", " | "),
        "capitals": clean.upper(),
        "few_letters": " ".join(str(1000 + i) for i in range(80)),
        "repeated_lines": "\n".join([prose(0, 200), *["read more"] * 9]),
        "odd_word_length": " ".join(prose(i, 12).replace(" ", "") for i in range(60)),
        None: prose(0, 50),
    }
    evaluated_df = quality_rules.apply_cascade(
        make_documents_df(spark, texts_by_rule.values()), quality_rules.ALL_RULES
    )
    assert collect_rows(evaluated_df.orderBy("doc_id"), "rejected_by", "kept") == [
        (name, name is None) for name in texts_by_rule
    ]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_predicate(text):
        return F.size(F.sort_array(F.split(F.repeat(text, 100), " "))) > 0

    rules = [
        Rule("never", lambda text: F.lit(None).cast("boolean")),
        Rule(
            "slow_but_often",
            lambda text: expensive_predicate(text) & ~text.startswith("0"),
        ),
        Rule("quick", lambda text: text.startswith("1")),
    ]
    corpus = make_documents_df(spark, [f"{i % 4} {prose(i, 60)}" for i in range(400)])
    plan = [
        (step.rule.name, step.rejection_rate)
        for step in quality_rules.plan_cascade(corpus, rules)
    ]
    assert plan == [("quick", 0.25), ("slow_but_often", 0.75), ("never", 0)]


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda text: text == ""),
        Rule("divides", lambda text: 1 / F.length(text) > 1),
    ]
    assert collect_sorted_rows(
        quality_rules.apply_cascade(make_documents_df(spark, ["", "x"]), rules), "kept"
    ) == [(False,), (True,)]


def test_handles_empty_input_edge_cases_and_conflicting_columns(spark):
    assert quality_rules.evaluate_quality(make_documents_df(spark, [])).count() == 0
    rows = [(None, prose(1, 60))] * 2 + [(1, text) for text in EDGE_CASE_TEXTS]
    extra_columns = dict.fromkeys(["kept", "_result", "trials"], F.lit("x"))
    evaluated_df = quality_rules.evaluate_quality(
        documents(spark, rows).withColumns(extra_columns)
    )
    result_counts = Counter(collect_rows(evaluated_df, "doc_id", "kept", "_result"))
    assert result_counts == {
        (None, True, "x"): 2,
        (1, False, "x"): len(EDGE_CASE_TEXTS),
    }
    assert has_efficient_native_plan(evaluated_df)


def test_sample_corpus_matches_brute_force_and_labels(spark, sample_folder):
    texts = dict(
        collect_rows(
            spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
        )
    )
    labels = dict(
        collect_rows(
            spark.read.parquet(f"{sample_folder}/labels.parquet"), "doc_id", "quality"
        )
    )
    results = collect_rows(queries.quality_verdicts(spark, sample_folder))
    assert len(results) == len(texts)
    for doc_id, *counts, base_failed, passed in results:
        assert tuple(counts) == brute_force(texts[doc_id])
        assert base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert passed == (labels.get(doc_id, passed) and not base_failed)
