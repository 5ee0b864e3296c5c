"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from orderloom.llm import queries, secret_scan
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    prose,
    has_efficient_native_plan,
)

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_pattern_spans(text):
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(spark, texts, model):
    rows = collect_rows(
        secret_scan.scan_secrets(make_documents_df(spark, texts), model).orderBy(
            "doc_id"
        ),
        "secrets",
    )
    return [[tuple(span.values()) for span in spans] for (spans,) in rows]


@pytest.fixture(scope="module")
def model(spark):
    corpus = make_documents_df(
        spark, [prose(seed, 300) for seed in range(30)] + EDGE_CASE_TEXTS
    )
    return secret_scan.fit_randomness_model(
        secret_scan.generate_training_samples(corpus)
    )


def test_known_secret_patterns_match_brute_force(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "toKen",
        "=",
        " : ",
        '"',
        "abc",
        "0f" * 6,
        "AKIA",
        "Q7" * 4,
        " ",
        "😀",
        "\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=60)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=token = abcdefgh",
        "a" * 23,
        "a" * 24,
        "AKIA" + "B" * 15,
        "AKIA" + "B" * 16,
    ]
    texts += ["é secret=abcdef " * 9000]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_spans(spark, texts, model)
    ]
    assert pattern_spans == [find_pattern_spans(text) for text in texts]


def test_randomness_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    keys = [base64.urlsafe_b64encode(rng.randbytes(24)).decode() for _ in range(300)]
    identifiers = [
        prose(1000 + i, 6).title().replace(" ", separator)
        for i in range(100)
        for separator in ("", "_")
    ]
    identifiers += [
        "getCustomerAccountBalance",
        "MAX_CONNECTION_RETRIES",
        "src/main/resources/templates",
    ]
    identifiers += ["internationalization"]
    detected_spans = collect_spans(
        spark, [f"é {token}." for token in keys + identifiers], model
    )
    assert sum(
        spans == [("random", 2, 34)] for spans in detected_spans[: len(keys)]
    ) >= 0.95 * len(keys)
    assert not any(detected_spans[len(keys) :])


def test_model_fit_on_single_class_adds_no_spans(spark):
    samples_df = create_literal_df(
        spark,
        [("aZ3kQ9", True), (None, False), ("name", None)],
        "value string, is_random boolean",
    )
    untrained_model = secret_scan.fit_randomness_model(samples_df)
    assert collect_spans(
        spark, ["q8Zk3LmP0xW7vB2nR5tY token=abcdef"], untrained_model
    ) == [[("assign", 21, 33)]]


def test_handles_empty_input_duplicates_and_conflicting_columns(spark, model):
    empty_df = make_documents_df(spark, [])
    untrained_model = secret_scan.fit_randomness_model(
        secret_scan.generate_training_samples(empty_df)
    )
    assert secret_scan.scan_secrets(empty_df, untrained_model).isEmpty()
    result = secret_scan.scan_secrets(
        documents(spark, [(None, "f" * 24)] * 2).withColumn("secrets", F.lit(1)), model
    )
    assert (
        collect_rows(result, "secrets")
        == [([{"kind": "hex", "start": 0, "end": 24}],)] * 2
    )
    assert has_efficient_native_plan(result)


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    expected = []
    for doc_id, text in collect_sorted_rows(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
    ):
        spans = find_pattern_spans(text)
        digest = hashlib.sha256(
            ",".join("%s:%d:%d" % span for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[
                    sum(span[0] == pattern[0] for span in spans)
                    for pattern in SECRET_PATTERNS
                ],
                digest,
            )
        )
    assert (
        collect_sorted_rows(queries.secret_spans(spark, sample_folder).drop("spans"))
        == expected
    )
