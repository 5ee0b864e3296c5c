"""SentencePiece encoding with BPE dropout, and the corresponding decoding.

Skipping some merges exposes a model to many segmentations of the same word (Provilkov, Emelianenko and Voita,
"BPE-Dropout", ACL 2020). Whether a merge is skipped depends on a hash of the seed, document, position and piece,
so token ids are deterministic across task retries and repartitioning, and vary with the seed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.batches import chunk_batches
from orderloom.llm.columns import null_to_empty
from orderloom.llm.piece_model import PieceModel

# Small enough for the merge queue's arrays to fit in the CPU cache.
_CHUNK_BYTES = 96 * 2**10


def encode_documents(
    documents: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` (whether the text round-trips).

    ``model_file`` must be a BPE model with byte fallback whose pieces do not span words. Without dropout, the token
    ids match SentencePiece's, except that a literal U+2581 is encoded as bytes to distinguish it from a space.

    A null or empty text produces no tokens, and long texts are not truncated. Rows with the same ``doc_id`` and text
    get the same token ids, including when ``doc_id`` is null. Empty input returns an empty DataFrame. Other columns
    are not read.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1.")
    model = PieceModel(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            texts = chunk["text"].to_pylist()
            ids = model.encode(texts, chunk["key"].to_numpy().view(np.uint64), dropout)
            lossless = [
                decoded == text for decoded, text in zip(model.decode(ids), texts)
            ]
            n_tokens = ids.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "n_tokens": n_tokens,
                    "lossless": lossless,
                }
            )

    doc_id = F.col("doc_id").cast("long")
    keyed_documents = documents.select(
        doc_id,
        null_to_empty("text").alias("text"),
        F.xxhash64(F.lit(seed), doc_id).alias("key"),
    )
    return keyed_documents.mapInArrow(
        encode, "doc_id long, ids array<int>, n_tokens long, lossless boolean"
    )


def decode_documents(encoded_documents: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, overwriting any existing one. Null ``ids`` decode to an empty string."""
    model = PieceModel(model_file)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(model.decode(ids), pa.string())

    return encoded_documents.withColumn("text", decode("ids"))
