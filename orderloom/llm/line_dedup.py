"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notices.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The owner of a key is the document with the
smallest id that contains it. The owner keeps all its lines with that key; they are dropped from every other document.

Duplicate detection shuffles no text. 128-bit key hashes are range-partitioned and sorted by document and position, so
each key's earliest occurrence comes first in its window. The output is one compressed bitmap per document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.columns import (
    ASCII_WHITESPACE,
    let,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from orderloom.llm.tables import take_sample, materialize_to_disk
from orderloom.session import get_shuffle_partitions

_KEY = ["key_high", "key_low"]
_WORD_BITS = 64
_KEEP_ALL_MASK = -1

# A key is hot if it accounts for at least a quarter of a partition in the sample.
_SAMPLE_PER_PARTITION = 200
_HOT_KEYS_PER_PARTITION = 4


def build_keep_bitmaps(documents: DataFrame, min_key_length: int = 10) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document that has lines to drop.

    Line ``i`` (zero-based) is kept if bit ``i % 64`` of word ``i // 64`` is set. ``keep`` lists the words as
    ascending ``(word, bits)`` and omits those in which all bits are set. ``text_hash`` distinguishes rows that
    share an id. Lines whose key has fewer than ``min_key_length`` code points are always kept.
    """
    occurrences = materialize_to_disk(_hash_line_occurrences(documents, min_key_length))
    # Salt hot keys by document to avoid skew, and broadcast their precomputed owners to every salted group.
    salted = occurrences.join(
        F.broadcast(_find_hot_key_owners(occurrences)), _KEY, "left"
    ).withColumn("piece", F.when(F.col("owner").isNotNull(), F.col("doc_id")))
    key_window = (
        Window.partitionBy(*_KEY, "piece")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    duplicate_lines = (
        salted.repartitionByRange(*_KEY, "piece")
        .sortWithinPartitions(*_KEY, "piece", "doc_id", "position")
        .withColumn("owner", F.coalesce("owner", F.first("doc_id").over(key_window)))
        .filter(F.col("doc_id") != F.col("owner"))
    )
    line_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("position") % _WORD_BITS
    )
    return (
        duplicate_lines.groupBy(
            "doc_id", "text_hash", _bitmap_word_index(F.col("position")).alias("word")
        )
        .agg(F.bitwise_not(F.bit_or(line_mask)).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` to the lines kept by :func:`build_keep_bitmaps`, and add ``n_lines`` and ``n_dropped``."""
    bitmap_col = unique_column_name(documents, "bitmap")
    bitmap = F.col(bitmap_col)
    join_condition = (F.col("doc_id") == bitmap["doc_id"]) & (
        F.xxhash64("text") == bitmap["text_hash"]
    )
    # Bitmaps are much smaller than their texts, and a shuffle hash join avoids sorting the texts.
    joined = documents.join(
        bitmaps.select(F.struct("*").alias(bitmap_col)).hint("shuffle_hash"),
        join_condition,
        "left",
    )

    def build_result(lines: Column) -> Column:
        return let(
            F.when(bitmap.isNull(), lines).otherwise(
                _filter_lines_by_bitmap(lines, bitmap["keep"])
            ),
            lambda kept_lines: F.struct(
                F.array_join(kept_lines, "\n").alias("text"),
                F.size(lines).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(kept_lines)).cast("long").alias("n_dropped"),
            ),
        )

    return with_struct_fields(
        joined, let(F.split(null_to_empty("text"), "\n"), build_result)
    ).drop(bitmap_col)


def drop_repeated_lines(documents: DataFrame, min_key_length: int = 10) -> DataFrame:
    """Drop lines that also occur in a document with a smaller id, and add ``n_lines`` and ``n_dropped`` to every row.

    A null or empty text counts as one empty line and is returned as an empty string. Long texts are not truncated.
    Rows that share an id count as one document and are all returned; rows with a null id take no part in
    deduplication and keep all their lines. Empty input returns an empty DataFrame. Other columns pass through, unless
    their names collide with an added column.
    """
    return apply_bitmaps(documents, build_keep_bitmaps(documents, min_key_length))


def _hash_line_occurrences(documents: DataFrame, min_key_length: int) -> DataFrame:
    texts = documents.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    normalized_lines = (
        lines.withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE)))
        .filter(F.length("line") >= min_key_length)
        .withColumn("line", _ascii_lower(F.col("line")))
    )
    return normalized_lines.withColumns(
        {key_col: F.xxhash64(F.lit(key_col), "line") for key_col in _KEY}
    ).drop("line")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also lowercase non-ASCII letters."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _find_hot_key_owners(occurrences: DataFrame) -> DataFrame:
    """Return the exact owners of up to four hot keys per partition. Sampling affects load balance, never the result."""
    n_partitions = get_shuffle_partitions(occurrences.sparkSession)
    hot_keys = (
        take_sample(occurrences, _SAMPLE_PER_PARTITION * n_partitions, seed=0)
        .groupBy(_KEY)
        .count()
        .filter(F.col("count") >= _SAMPLE_PER_PARTITION // _HOT_KEYS_PER_PARTITION)
        .orderBy(F.desc("count"), *_KEY)
        .limit(_HOT_KEYS_PER_PARTITION * n_partitions)
    )
    return (
        occurrences.join(F.broadcast(hot_keys), _KEY, "left_semi")
        .groupBy(_KEY)
        .agg(F.min("doc_id").alias("owner"))
    )


def _bitmap_word_index(position: Column) -> Column:
    return (position / _WORD_BITS).cast("int")


def _filter_lines_by_bitmap(lines: Column, sparse_bitmap: Column) -> Column:
    def fill_omitted_words(entry: Column, i: Column) -> Column:
        n_omitted = entry["word"] - F.coalesce(
            F.get(sparse_bitmap, i - 1)["word"] + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(_KEEP_ALL_MASK).cast("long"), n_omitted),
            F.array(entry["bits"]),
        )

    def should_keep_line(bitmap: Column, position: Column) -> Column:
        bits = F.coalesce(
            F.get(bitmap, _bitmap_word_index(position)), F.lit(_KEEP_ALL_MASK)
        )
        return F.getbit(bits, position % _WORD_BITS) == 1

    dense_bitmap = F.flatten(F.transform(sparse_bitmap, fill_omitted_words))
    return let(
        dense_bitmap,
        lambda bitmap: F.filter(
            lines, lambda _, position: should_keep_line(bitmap, position)
        ),
    )
