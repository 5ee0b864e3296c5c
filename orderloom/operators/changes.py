"""Compute the inserts, updates and deletes needed to sync existing rows with a desired state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WITHDRAWN = "withdrawn"

_AUDIT_COLUMNS = ("created_at", "updated_at")


def changed_rows(
    existing_df: DataFrame, desired_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return new and changed rows from ``desired_df``, plus existing rows missing from it, flagged ``withdrawn``.

    Audit timestamps are ignored in the comparison, and updated rows keep their original ``created_at``.
    """
    value_cols = [column for column in desired_df.columns if column not in key_cols]
    old, new = F.col("_old"), F.col("_new")
    joined = existing_df.select(*key_cols, F.struct(*value_cols).alias("_old")).join(
        desired_df.select(*key_cols, F.struct(*value_cols).alias("_new")),
        list(key_cols),
        "full",
    )
    before, after = (
        F.struct(*[row[name] for name in value_cols if name not in _AUDIT_COLUMNS])
        for row in (old, new)
    )
    columns = {name: F.coalesce(new, old)[name] for name in value_cols}
    if set(_AUDIT_COLUMNS) <= set(value_cols):
        columns["created_at"] = F.coalesce(old, new)["created_at"]
        columns["updated_at"] = F.greatest(columns["created_at"], columns["updated_at"])
    changed = joined.filter(old.isNull() | new.isNull() | ~before.eqNullSafe(after))
    return changed.withColumns(columns).select(
        *desired_df.columns, new.isNull().alias(WITHDRAWN)
    )
