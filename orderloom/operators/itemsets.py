"""Exact frequent itemset mining, extending itemsets one item at a time from (basket, prefix, item) rows.

Baskets are never collected into arrays, and very large baskets are never fully self-joined. When a large
basket exists, candidate items are first hashed into progressively finer buckets (cells), and an item keeps
only the cells it co-occurs with in enough baskets. This pruning loses no frequent itemsets and bounds the
fan-out of every join, regardless of basket size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_aggregate
from orderloom.session import checkpoint, materialize
from orderloom.sizing import rebind_to_session, get_sized_session

_GROUP_KEY = ["basket", "prefix"]
_ITEMSET_KEY = ["prefix", "item"]

# Pair generation increases the row count, so tasks are sized for this multiple of the input rows.
_PAIRS_PER_ROW = 2


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_cell_size: int = 512,
    cells_per_step: int = 64,
) -> DataFrame:
    """Return all itemsets of two or more items that appear in at least ``min_support`` baskets.

    ``basket_items`` has two columns, basket and item; duplicate rows are ignored. The result has ``items``, a
    sorted array, and ``baskets``, the support count. Cells are refined until each holds at most about
    ``max_cell_size`` items per basket, which affects only performance.
    """
    basket_items = checkpoint(
        basket_items.toDF("basket", "item").distinct()
    ).withColumn("weight", F.lit(1))
    spark = basket_items.sparkSession
    basket_items = rebind_to_session(
        basket_items, get_sized_session(spark, _PAIRS_PER_ROW * basket_items.count())
    )
    frequent_items = _find_frequent_keys(
        basket_items, ["item"], min_support
    ).withColumnRenamed("count", "popularity")
    occurrences = checkpoint(
        _deduplicate_baskets(basket_items.join(frequent_items, "item"))
    )
    occurrences = occurrences.withColumn("prefix", F.slice(F.array("item"), 1, 0))
    max_group_size = _max_group_size(occurrences, ["basket"])

    levels = []
    while not levels or max_group_size > 1:
        candidates = occurrences.withColumn("cell", F.lit(0))
        num_cells = 1
        while max_group_size > num_cells * max_cell_size:
            candidates = _refine_candidate_cells(
                candidates,
                occurrences,
                num_cells,
                num_cells * cells_per_step,
                min_support,
            )
            num_cells *= cells_per_step
        extended = _extend_itemsets(candidates, occurrences, num_cells)
        if max_group_size > 2:
            # These rows feed both the support count and the next level, so materialize to run the join only once.
            extended = materialize(extended)
        levels.append(_find_frequent_keys(extended, _ITEMSET_KEY, min_support))
        # Within a basket, a prefix cannot keep more items than it has frequent extensions.
        max_group_size = min(
            max_group_size - 1, _max_group_size(levels[-1], ["prefix"])
        )
        if max_group_size > 1:
            occurrences = checkpoint(
                extended.join(levels[-1], _ITEMSET_KEY, "left_semi")
            )
    items = F.sort_array(F.array_append("prefix", F.col("item")))
    return rebind_to_session(reduce(DataFrame.union, levels), spark).select(
        items.alias("items"), F.col("count").alias("baskets")
    )


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep one copy of each distinct basket with at least two items, weighted by its number of copies.

    Baskets are fingerprinted by their size and two 64-bit hashes, which are partially aggregated before the shuffle.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "item")).alias(f"hash_{seed}")
        for seed in (1, 2)
    ]
    distinct_baskets = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"), *hashes)
        .filter(F.col("size") > 1)
        .groupBy("size", "hash_1", "hash_2")
        .agg(F.min("basket").alias("basket"), F.count("*").alias("weight"))
    )
    return basket_items.drop("weight").join(
        distinct_baskets.select("basket", "weight"), "basket"
    )


def _extend_itemsets(
    candidates: DataFrame, occurrences: DataFrame, num_cells: int
) -> DataFrame:
    """Extend each itemset with a more frequent item from the same basket, so hot items come last and have low fan-out."""
    extensions = occurrences.select(
        *_GROUP_KEY, _cell(num_cells), "item", "popularity"
    ).toDF(*_GROUP_KEY, "cell", "next", "rival")
    is_more_frequent = (F.col("rival") > F.col("popularity")) | (
        (F.col("rival") == F.col("popularity")) & (F.col("next") > F.col("item"))
    )
    return (
        candidates.join(extensions, [*_GROUP_KEY, "cell"])
        .filter(is_more_frequent)
        .select(
            "basket", F.array_append("prefix", F.col("item")), "next", "rival", "weight"
        )
        .toDF(*_GROUP_KEY, "item", "popularity", "weight")
    )


def _refine_candidate_cells(
    candidates: DataFrame,
    occurrences: DataFrame,
    num_cells: int,
    num_finer_cells: int,
    min_support: int,
) -> DataFrame:
    """Split each candidate's cell into the finer cells present in its basket, and prune those below ``min_support``."""
    occupied_cells = occurrences.select(
        *_GROUP_KEY,
        _cell(num_cells).alias("cell"),
        _cell(num_finer_cells).alias("finer"),
    ).distinct()
    refined = (
        join_aggregate(candidates, occupied_cells, [*_GROUP_KEY, "cell"])
        .drop("cell")
        .withColumnRenamed("finer", "cell")
    )
    frequent_cells = _find_frequent_keys(refined, [*_ITEMSET_KEY, "cell"], min_support)
    return checkpoint(
        refined.join(frequent_cells, [*_ITEMSET_KEY, "cell"], "left_semi")
    )


def _cell(num_cells: int) -> Column:
    return F.pmod(F.xxhash64("item"), num_cells) if num_cells > 1 else F.lit(0)


def _find_frequent_keys(
    df: DataFrame, key: Sequence[str], min_support: int
) -> DataFrame:
    """Return the keys whose total weight is at least ``min_support``, with that total as ``count``."""
    return materialize(
        df.groupBy(*key)
        .agg(F.sum("weight").alias("count"))
        .filter(F.col("count") >= min_support)
    )


def _max_group_size(df: DataFrame, key: Sequence[str]) -> int:
    return (
        df.groupBy(*key).agg(F.count("*").alias("size")).agg(F.max("size")).first()[0]
        or 0
    )
