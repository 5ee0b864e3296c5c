"""Test the generic operators against brute-force references, including hot keys and long chains."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import ordered
from orderloom.operators.claims import grant_in_order
from orderloom.operators.components import connected_components
from orderloom.operators.itemsets import find_frequent_itemsets
from orderloom.operators.proximity import count_nearby
from orderloom.sources.literals import create_literal_df
from tests.brute_force import allocate_sequentially, sets_by_intersection
from tests.compare import collect_rows, collect_sorted_rows


@pytest.fixture
def lopsided(spark, settings):
    """Return a skewed DataFrame in which two thirds of the rows share one key.

    Most of those rows also share a time value. IDs span the full 64-bit range.
    """
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(3 * ordered.SMALL_GROUP_ROWS).selectExpr(
        "if(id % 3 > 0, -1, id div 15) AS key",
        "if(id % 4 > 0, 500, id % 1000) AS time",
        "xxhash64(id) AS id",
        "id % 7 - 3 AS weight",
    )


def get_max_partition_share(df):
    sizes = [
        size
        for _, size in collect_rows(
            df.groupBy(F.spark_partition_id()).agg(F.count("result"))
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("order", [["id"], ["time", "id"]])
def test_row_number_matches_window_and_distributes_hot_key(lopsided, order):
    numbered_df = ordered.with_row_number(lopsided, ["key"], order, "result")
    expected_df = lopsided.withColumn(
        "result", F.row_number().over(Window.partitionBy("key").orderBy(order))
    )
    assert collect_sorted_rows(numbered_df, "id", "result") == collect_sorted_rows(
        expected_df, "id", "result"
    )
    assert get_max_partition_share(numbered_df) < 1 / 3


def test_running_totals_include_ties_for_hot_key(lopsided):
    totals_df = ordered.with_running_totals(
        lopsided, ["key"], ["time"], {"result": "weight"}
    )
    expected_df = lopsided.withColumn(
        "result", F.sum("weight").over(Window.partitionBy("key").orderBy("time"))
    )
    assert collect_sorted_rows(totals_df, "id", "result") == collect_sorted_rows(
        expected_df, "id", "result"
    )


def test_with_previous_matches_lag_across_hot_key_partitions(lopsided):
    lagged_df = ordered.with_previous(lopsided, ["key"], ["time", "id"], "result")
    previous = (
        F.lag("id")
        .over(Window.partitionBy("key").orderBy("time", "id"))
        .alias("previous")
    )
    assert collect_sorted_rows(
        lagged_df, "id", F.col("result.id").alias("previous")
    ) == collect_sorted_rows(lopsided, "id", previous)
    assert get_max_partition_share(lagged_df) < 1 / 3


def test_connected_components_of_chain_star_and_cycle(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 10**12), 600)
    edges = [
        *pairwise(chain),
        *((-1, leaf) for leaf in range(-300, -1)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (9, 9),
    ]
    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {1, 2, 3},
        set(range(-300, 0)),
        set(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_connected_components_does_not_stall_planner_on_long_chain(spark):
    components_df = connected_components(
        spark.range(100_000).selectExpr("id", "id + 1")
    )
    assert collect_rows(components_df.groupBy("component").count(), "count") == [
        (100_001,)
    ]


def test_grant_in_order_matches_sequential_allocation(spark):
    rng = random.Random(2)
    claims = [(rng.randrange(150), rng.randrange(200)) for _ in range(400)]
    granted_df = grant_in_order(
        create_literal_df(spark, claims, "who bigint, seat int"), "who", ["seat"]
    )
    assert collect_sorted_rows(granted_df) == allocate_sequentially(claims)


def test_grant_in_order_resolves_independent_chains_across_partitions(spark):
    claims = [
        (claimant, claimant + claimant // 500 + offset)
        for claimant in range(8000)
        for offset in (0, 1)
    ]
    granted_df = grant_in_order(
        create_literal_df(spark, claims, "result bigint, seat int"), "result", ["seat"]
    )
    assert collect_sorted_rows(granted_df) == allocate_sequentially(claims)
    assert get_max_partition_share(granted_df) < 1 / 2


@pytest.mark.parametrize("wide", [6, 1000])
def test_frequent_itemsets_are_exact_with_and_without_wide_basket_pruning(spark, wide):
    rng = random.Random(3)
    basket_items = [
        (basket, int(rng.paretovariate(0.6)) % 120)
        for basket in range(300)
        for _ in range(4)
    ]
    basket_items += [(basket, item) for basket in (-1, -2) for item in range(120)]
    basket_items += [
        (1000 + item + 120 * copy, item) for item in range(120) for copy in range(4)
    ]
    itemsets_df = find_frequent_itemsets(
        create_literal_df(spark, basket_items, "basket int, item bigint"),
        5,
        wide,
        cells_per_step=6,
    )
    expected = sets_by_intersection(basket_items, 5)
    assert max(map(len, expected)) >= 3
    assert Counter(
        (tuple(items), support) for items, support in collect_rows(itemsets_df)
    ) == Counter(expected.items())


def test_all_subsets_of_frequent_itemset_are_frequent(spark):
    basket_items = [(basket, item) for basket in range(3) for item in range(5)]
    itemsets_df = find_frequent_itemsets(
        create_literal_df(spark, basket_items, "basket int, item int"), 3
    )
    subsets = [
        list(items) for size in range(2, 6) for items in combinations(range(5), size)
    ]
    assert collect_sorted_rows(itemsets_df) == [(items, 3) for items in sorted(subsets)]


def test_count_nearby_uses_inclusive_bounds(spark):
    rng = random.Random(4)

    def generate_position():
        millionths = rng.randrange(-6, 6) * 10_000 + rng.choice(
            [-1, 0, 0, 1, rng.randrange(10_000)]
        )
        return Decimal(millionths).scaleb(-6) + rng.choice(
            [0, 0, 10**20]
        ), rng.randrange(40) * 5 + rng.randrange(2)

    probes = [generate_position() for _ in range(300)]
    points = [
        (*generate_position(), rng.randrange(-(2**63), 2**63)) for _ in range(200)
    ]
    expected = []
    for amount, time in probes:
        ids = [
            point_id
            for point_amount, point_time, point_id in points
            if abs(point_amount - amount) <= Decimal("0.01")
            and abs(point_time - time) <= 5
        ]
        expected.append((amount, time, len(ids), ids[0] if len(ids) == 1 else None))
    schema = "amount decimal(28,6), time bigint"
    counts_df = count_nearby(
        create_literal_df(spark, probes, schema),
        create_literal_df(spark, points, f"{schema}, id bigint"),
        Decimal("0.01"),
        5,
    )
    assert {0, 1, 2} <= {row[2] for row in expected}
    assert Counter(collect_rows(counts_df)) == Counter(expected)


def test_count_nearby_avoids_join_explosion_on_dense_data(spark):
    row_count = 100_000
    points_df = spark.range(row_count).selectExpr(
        "CAST(9.99 AS decimal(28,6)) AS amount", "id AS time", "id"
    )
    counts_df = count_nearby(
        points_df.drop("id"), points_df, Decimal("0.01"), row_count
    )
    assert collect_rows(counts_df.groupBy("nearby").count()) == [(row_count, row_count)]
