import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderloom.llm import queries, stream_vbyte, tokenizing
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.tokenizing import tokenize, vocabulary_path
from tests.compare import collect_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_documents_df, prose

TOKENIZER_EDGE_CASES = [
    "It's ΟΔΟΣ İ e ́ é",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "x\x1cy\x85z　 12.5%",
    " we 'll ",
]


def get_reference_token_ids(vocabulary_name, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def test_stream_vbyte_produces_expected_control_and_data_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0200, 0x030000, 0x04000000, 255]), np.array([4, 0, 1])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00]), b"", bytes([0])]
    assert data.to_pylist() == [
        bytes([1, 0, 2, 0, 0, 3, 0, 0, 0, 4]),
        b"",
        bytes([255, 0, 0, 0]),
    ]


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.lists(strategies.integers(0, 2**32 - 1))))
def test_stream_vbyte_round_trips_arbitrary_uint32_values(sequences):
    values = sum(sequences, [])
    lengths = np.array([len(sequence) for sequence in sequences], int)
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, np.uint32), lengths), lengths
        ).tolist()
        == values
    )


def test_word_encoder_matches_reference_tokenizer():
    rng = random.Random(12)
    alphabet = [*map(chr, range(0x100)), *"aeinrst .,!'" * 25]
    texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(500)]
    encoder = tokenizing._WordEncoder(
        Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY)).to_str()
    )
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder._spellings
    assert [
        [*sequence, 2] for sequence in np.split(ids, offsets[1:-1])
    ] == get_reference_token_ids(queries.WORD_VOCABULARY, texts)


def test_word_encoder_is_correct_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_WORDS", 100)
    encoder = tokenizing._WordEncoder(
        Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY)).to_str()
    )
    texts = [prose(seed, 90) for seed in range(8)]
    for text, expected in zip(
        texts, get_reference_token_ids(queries.WORD_VOCABULARY, texts)
    ):
        assert encoder.encode(pa.array([text]))[0].tolist() == expected[:-1]


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [(queries.WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)],
)
def test_token_files_store_reference_token_ids_in_doc_id_order(
    spark, tmp_path, name, word_by_word
):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        prose(0, 60_000),
        *[prose(seed, 400) for seed in range(90)],
    ]
    rows = [(None, "no id"), (-3, "twice"), (-3, "twice"), *enumerate(texts)]
    shuffled_df = (
        documents(spark, rows[::-1]).withColumn("ids", F.lit("x")).repartition(3)
    )
    write_token_files(
        tokenize(shuffled_df, vocabulary_path(name), 2, word_by_word),
        str(tmp_path / "tokens"),
    )

    stored_rows = sorted(
        collect_rows(read_token_files(spark, str(tmp_path / "tokens"))),
        key=lambda row: row[1],
    )
    ids = get_reference_token_ids(name, [text for _, text in rows])
    offsets = accumulate(map(len, ids), initial=0)
    packed_ids = [np.array(sequence, "<u4").tobytes() for sequence in ids]
    assert stored_rows == list(
        zip((doc_id for doc_id, _ in rows), offsets, map(len, ids), packed_ids)
    )
    token_counts = Counter(token for sequence in ids for token in sequence)
    ranking = [
        row[1:]
        for row in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "tokens" / "ranks"))
        )
    ]
    assert ranking == sorted(token_counts.items(), key=lambda item: (-item[1], item[0]))


@pytest.mark.parametrize("common_id", [None, 2**62 + 100])
def test_skewed_doc_id_spans_shards_and_preserves_order(spark, tmp_path, common_id):
    rows = [(common_id, "word " * count) for count in range(200)] + [
        (2**62 + i, "word") for i in range(200)
    ]
    tokenized_df = tokenize(
        documents(spark, rows[::-1]), vocabulary_path(queries.WORD_VOCABULARY), 2
    )
    write_token_files(tokenized_df, str(tmp_path / "tokens"))

    stored_rows = collect_sorted_rows(
        read_token_files(spark, str(tmp_path / "tokens")), "start", "doc_id", "n_tokens"
    )
    expected = sorted((doc_id or 0, len(text.split()) + 1) for doc_id, text in rows)
    offsets = accumulate((length for _, length in expected), initial=0)
    assert stored_rows == [
        (start, doc_id or None, length)
        for start, (doc_id, length) in zip(offsets, expected)
    ]
    shard_counts_df = (
        spark.read.parquet(str(tmp_path / "tokens" / "tokens")).groupBy("shard").count()
    )
    assert max(collect_rows(shard_counts_df, "count")) < (60,)


def test_empty_input_round_trips(spark, tmp_path):
    tokenized_df = tokenize(
        make_documents_df(spark, []), vocabulary_path(queries.WORD_VOCABULARY), 2
    )
    write_token_files(tokenized_df, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []


def test_sample_corpus_matches_reference_tokenizer(spark, sample_folder):
    doc_ids, texts = zip(
        *collect_sorted_rows(
            spark.read.parquet(f"{sample_folder}/documents.parquet"), "doc_id", "text"
        )
    )
    ids = get_reference_token_ids(queries.WORD_VOCABULARY, texts)
    checksums = [zlib.crc32(np.array(sequence, "<u4").tobytes()) for sequence in ids]
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert collect_sorted_rows(queries.token_file_index(spark, sample_folder)) == list(
        expected
    )
