"""Skew-resistant window operations: row numbers, running totals and lag.

A window function sorts each group in a single task. These operators first detect groups large enough to
overload a task. They split only those groups into sort-order slices of similar size, run the window within
each slice, and carry one summary row per slice over to later slices. The result matches a plain window.

Key and order columns must not be null. Order columns must be numeric, and all but the last must be integers.
The input is read several times, so checkpoint it if it is expensive to compute.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.session import get_shuffle_partitions

# Groups with at most this many rows are not worth slicing.
SMALL_GROUP_ROWS = 10_000

_SLICES_PER_TASK = 4
_MAX_SLICES = 8192
_SAMPLE_PER_SLICE = 100
_MAX_EXACT_DOUBLE_INT = 2**52
_SLICE = "_slice"
_BUCKET = "_bucket"
_CARRY_OVER = "_carried"


def with_row_number(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each key. ``order`` must be unique within a key."""
    return with_running_totals(
        rows.withColumn(name, F.lit(1)), key, order, {name: name}
    )


def numbered_in_ranges(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add row numbers like :func:`with_row_number` and range-partition the result by key and row number.

    Unless a key has to span several tasks, the numbering and the range partitioning share a single shuffle.
    """
    regular_rows, sliced_rows = _split_off_hot_keys(
        rows.withColumn(name, F.lit(1)), key, order
    )
    if sliced_rows is None:
        return rows.repartitionByRange(*key).withColumn(
            name, F.sum(F.lit(1)).over(_window(key, order))
        )
    return _compute_running_totals(
        regular_rows, sliced_rows, key, order, {name: name}
    ).repartitionByRange(*key, name)


def with_running_totals(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Add running sums per key. ``totals`` maps each output column to its non-null input column.

    Each sum includes the key's preceding rows, the current row and any rows tied with it.
    """
    return _compute_running_totals(
        *_split_off_hot_keys(rows, key, order), key, order, totals
    )


def with_previous(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    name: str,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a struct of the previous row's ``order`` and ``value_cols`` columns, or null for a key's first row."""
    row_struct = F.struct(*order, *value_cols)
    regular_rows, sliced_rows = _split_off_hot_keys(rows, key, order)
    result = regular_rows.withColumn(name, F.lag(row_struct).over(_window(key, order)))
    if sliced_rows is None:
        return result

    slice_key = [*key, _SLICE]
    carry_over = (
        sliced_rows.groupBy(slice_key)
        .agg(F.max(row_struct).alias(_CARRY_OVER))
        .withColumn(_CARRY_OVER, F.lag(_CARRY_OVER).over(_window(key, [_SLICE])))
        .filter(F.col(_CARRY_OVER).isNotNull())
    )
    previous = F.coalesce(
        F.lag(row_struct).over(_window(slice_key, order)), _CARRY_OVER
    )
    return result.unionByName(
        sliced_rows.join(carry_over, slice_key, "left")
        .withColumn(name, previous)
        .drop(_SLICE, _CARRY_OVER)
    )


def _compute_running_totals(
    regular_rows: DataFrame,
    sliced_rows: DataFrame | None,
    key: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    result = regular_rows.withColumns(
        {
            name: F.sum(column).over(_window(key, order))
            for name, column in totals.items()
        }
    )
    if sliced_rows is None:
        return result

    slice_key = [*key, _SLICE]
    preceding_slices = _window(key, [_SLICE]).rowsBetween(Window.unboundedPreceding, -1)
    carry_over = (
        sliced_rows.groupBy(slice_key)
        .agg(*[F.sum(column).alias(name) for name, column in totals.items()])
        .select(
            *slice_key,
            *[F.sum(name).over(preceding_slices).alias(name) for name in totals],
        )
        .dropna()
        .select(*slice_key, F.struct(*totals).alias(_CARRY_OVER))
    )
    running_sums = {
        name: F.sum(column).over(_window(slice_key, order))
        + F.coalesce(F.col(_CARRY_OVER)[name], F.lit(0))
        for name, column in totals.items()
    }
    return result.unionByName(
        sliced_rows.join(carry_over, slice_key, "left")
        .withColumns(running_sums)
        .drop(_SLICE, _CARRY_OVER)
    )


def _window(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(*order)


def _split_off_hot_keys(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the regular rows and the hot-key rows sliced by ``order`` quantiles (None if no key is hot)."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_SLICES
    )
    # Counting rows per key hash reads only the key columns and shuffles very little data.
    key_hash = F.pmod(F.xxhash64(*key), num_slices)
    counts_by_hash = dict(rows.groupBy(key_hash).count().collect())
    skew_threshold = max(
        SMALL_GROUP_ROWS, _SLICES_PER_TASK * sum(counts_by_hash.values()) / num_slices
    )
    hot_counts = {
        hash_value: count
        for hash_value, count in counts_by_hash.items()
        if count > skew_threshold
    }
    if not hot_counts:
        return rows, None
    hot_rows = rows.filter(key_hash.isin(*hot_counts))
    # As in range partitioning, boundaries come from a sample. They affect load balance but never the result.
    sample = hot_rows.sample(
        min(1.0, _SAMPLE_PER_SLICE * num_slices / sum(hot_counts.values())), seed=0
    )
    quantiles = sample.approxQuantile(
        list(order), [i / num_slices for i in range(num_slices + 1)], 0.25 / num_slices
    )
    return rows.filter(~key_hash.isin(*hot_counts)), _assign_slices(
        hot_rows, dict(zip(order, quantiles))
    )


def _assign_slices(
    rows: DataFrame, bounds_by_column: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Add a slice number that is non-decreasing in the sort order of the columns.

    A leading-column value frequent enough to be a boundary gets its own bucket, which the remaining
    columns subdivide. This distributes rows across slices even when they all share one timestamp.
    """
    *leading_bounds, (last_column, last_bounds) = bounds_by_column.items()
    splits = sorted(set(last_bounds))
    sliced_rows = _bucketize(rows, last_column, splits).withColumnRenamed(
        _BUCKET, _SLICE
    )
    stride = len(splits) + 1
    for column, bounds in reversed(leading_bounds):
        exact_bounds = sorted(
            {bound for bound in bounds if abs(bound) < _MAX_EXACT_DOUBLE_INT} or {0.0}
        )
        splits = [edge for bound in exact_bounds for edge in (bound, bound + 0.5)]
        is_single_value_bucket = F.col(_BUCKET) % 2 == 1
        slice_id = F.col(_BUCKET) * stride + F.when(
            is_single_value_bucket, F.col(_SLICE)
        ).otherwise(0)
        sliced_rows = (
            _bucketize(sliced_rows, column, splits)
            .withColumn(_SLICE, slice_id)
            .drop(_BUCKET)
        )
        stride *= len(splits) + 1
    return sliced_rows


def _bucketize(rows: DataFrame, column: str, splits: Sequence[float]) -> DataFrame:
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=column, outputCol=_BUCKET
    )
    return bucketizer.transform(rows).withColumn(_BUCKET, F.col(_BUCKET).cast("bigint"))
