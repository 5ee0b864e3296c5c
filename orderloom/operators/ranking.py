"""Top-N rows per group.

Spark optimizes a row number followed directly by a filter into a window group limit, which it also applies before
the shuffle. Each input partition therefore shuffles only a few rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols`` values."""
    return top_per_group(
        df, key, [F.desc(column) for column in version_cols], 1, "_rank"
    ).drop("_rank")
