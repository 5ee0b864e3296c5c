"""Count the points within an amount and time tolerance of each probe row, without a range join.

Many probes and points can share the same amount and day, so a range join could be quadratic. Instead, the
amount axis is divided into cells with power-of-two widths (dyadic intervals). A probe's amount range is the union
of a few cells, and within a cell the point count for a time range is the difference between two running counts.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_aggregate
from orderloom.operators.ordered import with_running_totals
from orderloom.session import checkpoint

# Amounts are integer multiples of this step.
AMOUNT_STEP = Decimal("0.000001")

_CELL_KEY = ["width", "start"]
_POSITION_KEY = ["amount", "time"]


def count_nearby(
    probes: DataFrame, points: DataFrame, amount_tolerance: Decimal, time_tolerance: int
) -> DataFrame:
    """Add ``nearby``, the number of points within both tolerances (inclusive), to each probe.

    Both inputs have a decimal ``amount`` and an integer ``time``; points also have an integer ``id``.
    ``only_id`` is the matching point's id if there is exactly one, and null otherwise.
    """
    tolerance_steps = int(amount_tolerance / AMOUNT_STEP)
    widths = [2**level for level in range((2 * tolerance_steps + 1).bit_length())]
    probe_cells = _covering_cells(
        _explode_cell_widths(probes.select(_POSITION_KEY).distinct(), widths),
        tolerance_steps,
    )
    point_cells = _explode_cell_widths(points, widths).withColumn(
        "start", _amount_at(_floor_to_cell(F.col("offset")))
    )
    point_totals = checkpoint(
        join_aggregate(
            point_cells,
            probe_cells.select(_CELL_KEY).distinct(),
            _CELL_KEY,
            "left_semi",
        )
        .groupBy(*_CELL_KEY, F.col("time").alias("at"))
        .agg(
            F.count("*").alias("points"),
            F.sum(F.col("id").cast("decimal(20,0)")).alias("ids"),
        )
    )
    range_endpoints = (
        join_aggregate(
            probe_cells,
            point_totals.select(_CELL_KEY).distinct(),
            _CELL_KEY,
            "left_semi",
        )
        .withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1))))
        .withColumn(
            "at",
            F.col("time")
            + F.when(F.col("sign") > 0, time_tolerance).otherwise(-time_tolerance - 1),
        )
        .withColumns({"points": F.lit(0), "ids": F.lit(0)})
    )
    timeline = checkpoint(
        point_totals.unionByName(range_endpoints, allowMissingColumns=True)
    )
    counts = (
        with_running_totals(
            timeline, _CELL_KEY, ["at"], {"points": "points", "ids": "ids"}
        )
        .filter(F.col("sign").isNotNull())
        .groupBy(_POSITION_KEY)
        .agg(
            *[
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in ("points", "ids")
            ]
        )
    )
    return join_aggregate(probes, counts, _POSITION_KEY, "left").select(
        *probes.columns,
        F.coalesce("points", F.lit(0)).alias("nearby"),
        # With exactly one matching point, the sum of ids is that point's id.
        F.when(F.col("points") == 1, F.col("ids").try_cast("bigint")).alias("only_id"),
    )


def _explode_cell_widths(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode rows by cell ``width``, expressing the amount as an ``offset`` in steps from a cell-aligned ``anchor``.

    Cells can then be computed with small integers, which is much faster than high-precision decimal arithmetic.
    """
    remainder = F.pmod(F.col("amount"), F.lit(widths[-1] * AMOUNT_STEP))
    anchored = df.withColumns(
        {
            "anchor": F.col("amount") - remainder,
            "offset": (remainder / AMOUNT_STEP).cast("int"),
        }
    )
    return anchored.withColumn("width", F.explode(F.lit(widths)))


def _floor_to_cell(offset: Column) -> Column:
    return offset - F.pmod(offset, F.col("width"))


def _amount_at(offset: Column) -> Column:
    return F.col("anchor") + offset * AMOUNT_STEP


def _covering_cells(positions: DataFrame, tolerance_steps: int) -> DataFrame:
    """Return the cells that exactly cover each position's amount range, at most two per width."""
    width = F.col("width")
    low = -_floor_to_cell(tolerance_steps - F.col("offset"))
    high = _floor_to_cell(F.col("offset") + tolerance_steps + 1)
    # At each width, keep the first and last cell of the range unless a wider cell already covers it.
    edge_cells = F.array(
        F.when(F.pmod(low, width * 2) != 0, low),
        F.when(F.pmod(high, width * 2) != 0, high - width),
    )
    return (
        positions.filter(low < high)
        .withColumn("end", F.explode(edge_cells))
        .filter(F.col("end").isNotNull())
        .select(*_POSITION_KEY, "width", _amount_at(F.col("end")).alias("start"))
    )
