"""A compact file format for the token ids of a corpus, sorted by document id.

Each token id is replaced by its frequency rank in the corpus, so the most frequent tokens take one byte, and the ranks
are encoded with :mod:`~orderloom.llm.stream_vbyte`. Using Parquet as the container provides Spark's commit protocol
on any file system. A folder contains three tables:

- ``ranks``: ``rank``, ``token_id`` and ``frequency``.
- ``tokens``: one file per ``shard`` and one row per document: ``doc_id``, ``n_tokens``, the ``control`` and
  ``data`` bytes, and the token ``offset`` within the shard.
- ``shards``: each ``shard`` and its ``start`` offset in the corpus. Written last, so it serves as a completion marker.
"""

import math
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import stream_vbyte
from orderloom.llm.batches import (
    chunk_batches,
    lengths_to_offsets,
    pack_arrays,
    unpack_arrays,
)
from orderloom.llm.tables import take_sample, materialize_to_disk
from orderloom.llm.tokenizing import ID_TYPE
from orderloom.session import get_shuffle_partitions
from orderloom.sources.literals import create_literal_df

_CHUNK_BYTES = 2**20
_SAMPLE_PER_SHARD = 100
_SORT_KEY = ["doc_id", "n_tokens"]
_RANKS_SCHEMA = "rank long, token_id long, frequency long"
_ENCODED_SCHEMA = "doc_id long, n_tokens long, control binary, data binary, shard int"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, offset long"
_SHARDS_SCHEMA = "shard int, start long"


def write_token_files(tokenized: DataFrame, folder: str) -> None:
    """Write the ``doc_id`` and packed ``ids`` from :func:`~orderloom.llm.tokenizing.tokenize` to a new folder.

    Rows are never split or truncated. Null document ids sort first, and rows with the same id are sorted by length
    and then by encoded bytes, so a heavily duplicated id can span several shards. Empty input produces a folder that
    reads back empty. Other columns are ignored.
    """
    spark = tokenized.sparkSession
    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    tokenized = materialize_to_disk(
        tokenized.select("doc_id", n_tokens.alias("n_tokens"), "ids"),
        compression="zstd",
    )
    frequencies = _count_token_frequencies(tokenized)
    boundaries = _compute_shard_boundaries(tokenized)
    create_literal_df(
        spark, [(rank, *row) for rank, row in enumerate(frequencies)], _RANKS_SCHEMA
    ).write.parquet(f"{folder}/ranks")
    ranked_ids = [token_id for token_id, _ in frequencies]
    id_to_rank = np.zeros(max(ranked_ids, default=0) + 1, ID_TYPE)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "ids", _CHUNK_BYTES):
            lengths = chunk["n_tokens"].to_numpy()
            control, data = stream_vbyte.encode(
                id_to_rank.take(unpack_arrays(chunk["ids"], ID_TYPE)), lengths
            )
            shards = pa.array(
                [bisect(boundaries, key) for key in _sort_keys(chunk)], pa.int32()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": lengths,
                    "control": control,
                    "data": data,
                    "shard": shards,
                }
            )

    encoded_df = tokenized.mapInArrow(encode, _ENCODED_SCHEMA)
    sorted_df = encoded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions(encoded_df.columns)
    sorted_df.mapInArrow(_with_offsets, _TOKENS_SCHEMA).write.parquet(
        f"{folder}/tokens", compression="zstd"
    )

    sizes = sorted(
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{folder}/tokens")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    starts = accumulate((size for _, size in sizes), initial=0)
    create_literal_df(
        spark, list(zip((shard for shard, _ in sizes), starts)), _SHARDS_SCHEMA
    ).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and packed ``ids``."""
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype(ID_TYPE)
    shard_starts = dict(
        spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards").collect()
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "data", _CHUNK_BYTES // 4):
            lengths = chunk["n_tokens"].to_numpy()
            ids = pack_arrays(
                rank_to_id.take(
                    stream_vbyte.decode(chunk["control"], chunk["data"], lengths)
                ),
                lengths_to_offsets(lengths),
            )
            starts = chunk["offset"].to_numpy() + [
                shard_starts[shard] for shard in chunk["shard"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )

    encoded_df = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")
    return encoded_df.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _compute_shard_boundaries(tokenized: DataFrame) -> list[tuple[float, int]]:
    """Return the starting sort key of each shard after the first. Sampling affects shard balance, not row order.

    Reads only the key columns, whereas Spark's range partitioning would encode every document to draw its sample.
    """
    num_shards = get_shuffle_partitions(tokenized.sparkSession)
    keys = sorted(
        _sort_keys(
            take_sample(
                tokenized.select(_SORT_KEY), _SAMPLE_PER_SHARD * num_shards, seed=0
            ).toArrow()
        )
    )
    step = max(1, math.ceil(len(keys) / num_shards))
    return sorted(set(keys[step::step]))


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[float, int]]:
    doc_ids, lengths = (rows[name].to_pylist() for name in _SORT_KEY)
    return zip((-math.inf if doc_id is None else doc_id for doc_id in doc_ids), lengths)


def _with_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        base_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))


def _count_token_frequencies(tokenized: DataFrame) -> list[tuple[int, int]]:
    """Return ``(token_id, count)`` pairs for the corpus, most frequent first. Bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for chunk in chunk_batches(batches, "ids", _CHUNK_BYTES):
            prev_counts = counts
            counts = np.bincount(
                unpack_arrays(chunk["ids"], ID_TYPE), minlength=len(counts)
            )
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id long, frequency long"
    )
    totals = partial_counts.groupBy("token_id").sum("frequency").collect()
    return sorted(map(tuple, totals), key=lambda row: (-row[1], row[0]))
