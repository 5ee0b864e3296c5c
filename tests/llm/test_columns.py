from itertools import accumulate

from pyspark.sql import functions as F

from orderloom.llm.columns import prefix_sums, with_struct_fields
from orderloom.llm.tables import (
    deduplicate_by_key,
    materialize_to_disk,
    skew_join_totals,
)
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_rows, collect_sorted_rows


def test_prefix_sums_across_block_size_boundaries(spark):
    arrays = [list(range(3, 3 + size)) for size in (*range(18), 1000)]
    df = create_literal_df(spark, [(values,) for values in arrays], "values array<int>")
    assert collect_rows(df.select(prefix_sums(F.col("values")))) == [
        (list(accumulate(values)),) for values in arrays
    ]


def test_with_struct_fields_replaces_only_conflicting_columns(spark):
    df = create_literal_df(spark, [(1, 2, 3)], "_result int, N int, `a.b` int")
    result = with_struct_fields(df, F.struct(F.lit(9).alias("n")))
    assert (result.columns, collect_rows(result)) == (
        ["_result", "n", "a.b"],
        [(1, 9, 3)],
    )


def test_deduplicate_by_key_keeps_one_row_per_id(spark):
    rows = [
        ("x", 1, "a"),
        ("y", 1, "b"),
        ("z", 2, None),
        ("z", 2, None),
        ("w", None, "c"),
        ("v", 3, "d"),
    ]
    df = create_literal_df(spark, rows, "_row string, id long, text string")
    assert collect_sorted_rows(deduplicate_by_key(df, "id", "text")) == [
        ("v", 3, "d"),
        ("y", 1, "b"),
        ("z", 2, None),
    ]


def test_materialize_to_disk_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    assert materialize_to_disk(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.get(config_key) == original_value


def test_skew_join_totals_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(8000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, -1, id div 4) AS key"
    )
    joined_df = skew_join_totals(
        skewed_df, skewed_df.groupBy("key").count().filter("key <> 7"), "key", "count"
    )
    assert collect_sorted_rows(joined_df.groupBy("count").agg(F.count("*"))) == [
        (None, 2),
        (2, 3998),
        (4000, 4000),
    ]
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("count").alias("size")
    )
    assert max(collect_rows(partition_sizes_df, "size")) < (1500,)
