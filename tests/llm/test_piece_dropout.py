import base64
import random
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from orderloom.llm import queries
from orderloom.llm.batches import splitmix64_hash
from orderloom.llm.piece_dropout import decode_documents, encode_documents
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.tokenizing import vocabulary_path
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_documents_df, prose

TOKENIZER_EDGE_CASES = [
    "  two  spaces ",
    "<s> <0x41> <unk>",
    " " * 70 + "x",
    "=" * 333,
    "the" * 50,
    "日本語のテキスト",
    "ﬁ ²",
]


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def reference_bpe_encode(processor, text, key, dropout):
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    while True:
        merge_candidates = []
        for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece = processor.piece_to_id(left + right)
            dropout_hash = splitmix64_hash(
                np.array(
                    [((key + offset) * 0x9E3779B97F4A7C15 + piece) % 2**64], np.uint64
                )
            )[0]
            if piece != processor.unk_id() and dropout_hash > int(dropout * 2**64):
                merge_candidates.append((-processor.get_score(piece), i))
        if not merge_candidates:
            return [processor.piece_to_id(piece) for _, piece in symbols]
        i = min(merge_candidates)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]


def test_token_ids_match_sentencepiece_without_dropout(model, library):
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS]
        + TOKENIZER_EDGE_CASES
        + [prose(seed, 200).title() for seed in range(20)]
    )
    assert model.encode(
        texts, np.zeros(len(texts), np.uint64), 0
    ).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference_bpe(model, library, dropout):
    texts = [
        prose(1, 30),
        "a   b",
        prose(2, 30).replace(" ", ""),
        "=" * 90 + " " + "ab" * 40,
    ]
    keys = [2**64 - 5, 7, 2**40, 99]
    expected = [
        reference_bpe_encode(library, text, key, dropout)
        for text, key in zip(texts, keys)
    ]
    assert (
        model.encode(texts, np.array(keys, np.uint64), dropout).to_pylist() == expected
    )


def test_text_without_spaces_splits_only_at_safe_piece_boundaries(model, library):
    random_bytes = random.Random(5).randbytes(150)
    texts = [
        base64.b64encode(random_bytes).decode(),
        random_bytes.hex(),
        prose(5, 30).replace(" ", "/"),
    ]
    keys = np.full(len(texts), 3, np.uint64)
    assert model.encode(texts, keys, 0).to_pylist() == library.encode(texts)
    assert model.encode(texts, keys, 0.3).to_pylist() == [
        reference_bpe_encode(library, text, 3, 0.3) for text in texts
    ]

    def may_merge(pairs):
        return model.may_share_a_piece(
            *np.array([library.piece_to_id(list(pair)) for pair in pairs]).T
        )

    special_token_checks = (library.is_byte, library.is_control, library.is_unknown)
    pieces = [
        library.id_to_piece(i)
        for i in range(len(library))
        if not any(check(i) for check in special_token_checks)
    ]
    assert may_merge({pair for piece in pieces for pair in pairwise(piece)}).all()
    assert may_merge(pairwise(texts[0])).mean() < 0.6


@settings(database=None, deadline=None)
@given(
    strategies.lists(strategies.text() | strategies.text("▁ at\n")),
    strategies.floats(0, 1),
)
def test_arbitrary_text_round_trips(model, texts, dropout):
    assert (
        model.decode(
            model.encode(texts, np.arange(len(texts), dtype=np.uint64), dropout)
        )
        == texts
    )


def test_encoding_depends_on_seed_and_doc_id_but_not_on_partitioning(
    spark, model_file, library
):
    text = prose(3, 200)
    corpus = documents(spark, [(1, text), (1, text), (2, text)])
    baseline = collect_sorted_rows(
        encode_documents(corpus, model_file), "doc_id", "ids"
    )
    assert baseline[0] == baseline[1] and baseline[0][1] != baseline[2][1]
    assert baseline == collect_sorted_rows(
        encode_documents(corpus.coalesce(1), model_file), "doc_id", "ids"
    )
    assert baseline != collect_sorted_rows(
        encode_documents(corpus, model_file, seed=1), "doc_id", "ids"
    )
    assert (
        len(baseline[0][1]) > len(library.encode(text))
        and library.decode(baseline[0][1]) == text
    )


def test_edge_case_rows_round_trip(spark, model_file):
    rows = [
        (None, "no id"),
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *TOKENIZER_EDGE_CASES,
                "a▁b",
                prose(4, 150_000),
                "xo" * 5000,
            ]
        ),
    ]
    encoded_df = encode_documents(
        documents(spark, rows).withColumns({"ids": F.lit(1), "key": F.lit(1)}),
        model_file,
    )
    decoded_df = decode_documents(encoded_df, model_file)
    assert collect_sorted_rows(decoded_df, "doc_id", "text", "lossless") == [
        (doc_id, text or "", True) for doc_id, text in rows
    ]


def test_handles_null_token_ids_and_empty_input(spark, model_file, library):
    token_ids_df = create_literal_df(
        spark, [(None,), ([1, None, *library.encode("ok"), 2],)], "ids array<int>"
    )
    assert collect_rows(decode_documents(token_ids_df, model_file), "text") == [
        ("",),
        ("ok",),
    ]
    assert encode_documents(make_documents_df(spark, []), model_file).collect() == []


def test_sample_corpus_decodes_with_sentencepiece(spark, sample_folder, library):
    texts = collect_sorted_rows(
        spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
    )
    encoded_rows = collect_sorted_rows(queries.dropout_encodings(spark, sample_folder))
    assert [
        (doc_id, library.decode(ids)) for doc_id, ids, _, _ in encoded_rows
    ] == texts
    assert all(
        lossless and n_tokens == len(ids) for _, ids, n_tokens, lossless in encoded_rows
    )
