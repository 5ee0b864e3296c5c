"""Prepare large tables for sketch aggregation."""

from pyspark.sql import DataFrame

from orderloom.session import get_shuffle_partitions


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most the number of shuffle partitions, without shuffling.

    Each task builds its own sketch and a single task merges them. With one sketch per file split, the merge
    cost would grow with the input size.
    """
    return df.coalesce(get_shuffle_partitions(df.sparkSession))
