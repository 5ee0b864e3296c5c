"""Corpus table reader and DataFrame utilities shared by several operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import unique_column_name
from orderloom.session import materialize, get_shuffle_partitions

_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker retain the memory allocated for their largest text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_HOT_KEYS_PER_PARTITION = 4


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def materialize_to_disk(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared directory, clean up its shuffle files, and read it back.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job needs disk space for
    all its shuffles at once. The config overrides apply to this write only.
    """
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _STAGING_SETTINGS}
    try:
        for name, value in _STAGING_SETTINGS.items():
            conf.set(name, value)
        return materialize(df, compression)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep one row per non-null ``key``, choosing a row with the greatest ``order_by`` value.

    Only the key column is read to find duplicates, so a table with unique keys is never fully shuffled.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    duplicate_keys_df = (
        non_null_df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if duplicate_keys_df.isEmpty():
        return non_null_df
    row_col = unique_column_name(df, "row")
    deduplicated_df = (
        non_null_df.join(duplicate_keys_df, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(order_by)).alias(row_col))
        .select(f"{row_col}.*")
    )
    return (
        non_null_df.limit(0)
        .unionByName(non_null_df.join(duplicate_keys_df, key, "left_anti"))
        .unionByName(deduplicated_df)
    )


def take_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a uniform random sample of about ``size`` rows, or all rows if the table is smaller."""
    return df.sample(min(1.0, size / max(df.count(), 1)), seed=seed)


def skew_join_totals(
    df: DataFrame,
    totals_df: DataFrame,
    key: str,
    count_col: str,
    spread_by: str = "doc_id",
) -> DataFrame:
    """Left-join ``df`` to its per-key aggregates, salting hot keys to handle skew.

    ``count_col`` holds each key's row count in ``totals_df``. The totals of the most frequent keys (four per shuffle
    partition) are broadcast, and their rows are salted by ``spread_by``. No other key can then account for more
    than a quarter of an evenly sized partition.
    """
    totals_df = materialize_to_disk(totals_df)
    values = F.struct(*[column for column in totals_df.columns if column != key])
    hot_keys_df = totals_df.orderBy(F.desc(count_col), key).limit(
        _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    # Spark would constant-fold a plain literal out of the join keys.
    zero_salt = F.when(F.col(count_col) > 0, 0)
    return (
        df.join(
            F.broadcast(hot_keys_df.select(key, values.alias("_heavy"))), key, "left"
        )
        .withColumn(
            "_salt", F.when(F.col("_heavy").isNotNull(), F.hash(spread_by)).otherwise(0)
        )
        .join(
            totals_df.select(key, zero_salt.alias("_salt"), values.alias("_light")),
            [key, "_salt"],
            "left",
        )
        .withColumn("_totals", F.coalesce("_heavy", "_light"))
        .select(*df.columns, "_totals.*")
    )
