"""Word shingle sets, with a lossless prefilter for near-duplicate candidates.

Most shingles in a corpus occur in only one document. They sort first in rarest-first order and match nothing, so a
document whose prefix contains only these can be skipped. Finding them takes one shuffle of about five bytes per shingle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    chunk_batches,
    pack_arrays,
    find_run_boundaries,
    splitmix64_hash,
    unpack_arrays,
)
from orderloom.llm.columns import null_to_empty
from orderloom.llm.tables import materialize_to_disk
from orderloom.session import get_shuffle_partitions

_CHUNK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_BUCKET = 16 * 2**20


def build_shingle_sets(
    documents: DataFrame, shingle_size: int, min_shared_percent: int
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``digest`` and ``shingles`` for each document. Document ids must be unique.

    Shingles are 64-bit fingerprints, and equal sets have equal 128-bit digests. ``shingles`` is null if the set is
    empty, or if less than ``min_shared_percent`` of it occurs in other documents.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    unshared_counts_df = materialize_to_disk(
        _count_unshared_shingles(texts_df, shingle_size)
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            shingle_sets = [
                compute_shingle_set(text, shingle_size)
                for text in chunk["text"].to_pylist()
            ]
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            candidate_mask = (sizes > 0) & (
                100 * (sizes - chunk["unshared"].fill_null(0).to_numpy())
                >= min_shared_percent * sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "shingles": pa.array(
                        [
                            shingles.view(np.int64) if is_candidate else None
                            for shingles, is_candidate in zip(
                                shingle_sets, candidate_mask
                            )
                        ],
                        pa.list_(pa.int64()),
                    ),
                }
            )

    joined_df = texts_df.join(unshared_counts_df.hint("shuffle_hash"), "doc_id", "left")
    return materialize_to_disk(
        joined_df.mapInArrow(
            shingle_batches,
            "doc_id long, size long, digest binary, shingles array<long>",
        )
    )


def compute_shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted fingerprints of a UTF-8 text's distinct shingles.

    Text shorter than ``shingle_size`` words forms a single shingle, or none if it has no words.
    On bytes, ``lower`` only converts A-Z and ``split`` only splits on ASCII whitespace.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = max(1, min(shingle_size, len(word_hashes)))
    n_shingles = len(word_hashes) - width + 1
    fingerprints = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        fingerprints *= 0x9E3779B97F4A7C15
        fingerprints ^= word_hashes[offset : offset + n_shingles]
    fingerprints = np.sort(splitmix64_hash(fingerprints))
    return fingerprints[find_run_boundaries(fingerprints)[:-1]]


def _count_unshared_shingles(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return a lower bound on the number of shingles unique to each document.

    Shingles are identified only by their bucket and a 32-bit hash tag. A tag collision makes two shingles look
    shared, which can only let more documents through the prefilter.
    """
    text_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(texts_df.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            shingle_sets = [
                compute_shingle_set(text, shingle_size)
                for text in chunk["text"].to_pylist()
            ]
            shingles = np.concatenate(shingle_sets)
            doc_ids = np.repeat(
                chunk["doc_id"].to_numpy(),
                [len(shingle_set) for shingle_set in shingle_sets],
            )
            keep_mask = _keep_at_most_two_mask(shingles)
            shingles = shingles[keep_mask]
            doc_ids = doc_ids[keep_mask]
            yield _partition_by_bucket(
                shingles >> 32,
                n_buckets,
                tags=shingles.astype(np.uint32),
                owners=doc_ids,
            )

    def count_unshared(postings: pa.Table) -> pa.Table:
        tags = unpack_arrays(postings["tags"], np.uint32)
        doc_ids = unpack_arrays(postings["owners"], np.int64)
        run_starts = find_run_boundaries(doc_ids)[:-1]
        counts = np.add.reduceat(_occurs_once(tags), run_starts, dtype=np.int32)
        keys = splitmix64_hash(doc_ids[run_starts].view(np.uint64))
        return pa.table(
            _partition_by_bucket(
                keys, n_buckets, owners=doc_ids[run_starts], counts=counts
            )
        )

    def sum_counts(partial_counts: pa.Table) -> pa.Table:
        doc_ids, doc_indices = np.unique(
            unpack_arrays(partial_counts["owners"], np.int64), return_inverse=True
        )
        counts = np.bincount(
            doc_indices, unpack_arrays(partial_counts["counts"], np.int32)
        ).astype(np.int64)
        return pa.table({"doc_id": doc_ids, "unshared": counts})

    return (
        texts_df.mapInArrow(emit_postings, "bucket long, tags binary, owners binary")
        .groupBy("bucket")
        .applyInArrow(count_unshared, "bucket long, owners binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(sum_counts, "doc_id long, unshared long")
    )


def _keep_at_most_two_mask(shingles: np.ndarray) -> np.ndarray:
    """Return a mask that keeps at most two occurrences of a shingle, which is enough to mark it as shared.

    This limits skew: a shingle in every document adds two entries per chunk to its bucket, not one per document.
    """
    order = _argsort_tags(shingles.astype(np.uint32))
    sorted_shingles = shingles[order]
    keep_mask = np.ones(len(shingles), bool)
    keep_mask[
        order[2:][
            (sorted_shingles[2:] == sorted_shingles[1:-1])
            & (sorted_shingles[2:] == sorted_shingles[:-2])
        ]
    ] = False
    return keep_mask


def _occurs_once(tags: np.ndarray) -> np.ndarray:
    order = _argsort_tags(tags)
    boundaries = find_run_boundaries(tags[order])
    is_unique = np.zeros(len(tags), bool)
    is_unique[order[boundaries[:-1][np.diff(boundaries) == 1]]] = True
    return is_unique


def _argsort_tags(tags: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit values. Sorting them packed with their indices is several times faster."""
    keys = (tags.astype(np.uint64) << 32) | np.arange(len(tags), dtype=np.uint64)
    keys.sort()
    return (keys & 0xFFFFFFFF).view(np.int64)


def _partition_by_bucket(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty bucket, with its values from each column packed in their original order."""
    bucket_ids = (keys % n_buckets).astype(np.uint32)
    order = _argsort_tags(bucket_ids)
    boundaries = find_run_boundaries(bucket_ids[order])
    packed_columns = {
        name: pack_arrays(values[order], boundaries) for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[boundaries[:-1]]].astype(np.int64),
            **packed_columns,
        }
    )
