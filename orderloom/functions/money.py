"""Line amounts, discounts and rates in exact decimals. Rounding is half away from zero.

Results have higher precision than their target columns, so an overflow can be
reported by a validation rule instead of failing the job.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
MONEY_SUM = "decimal(38,4)"
RATE = "decimal(4,3)"

# Maximum discount applied, and maximum difference at which two amounts are considered equal.
DISCOUNT_CAP = Decimal("0.5")
TOLERANCE = Decimal("0.01")


def cap_discount(discount: Column) -> Column:
    """Cap the discount at ``DISCOUNT_CAP``. Negative values and nulls are unchanged."""
    return F.when(discount > DISCOUNT_CAP, DISCOUNT_CAP).otherwise(discount)


def discount_rate() -> Column:
    """Return the line's capped discount, rounded to three decimal places."""
    return F.round(cap_discount(F.col("unit_price_discount")), 3)


def gross_amount() -> Column:
    """Return the line amount before discount."""
    return F.col("order_qty") * F.col("unit_price")


def net_amount() -> Column:
    """Return the line amount after the capped, unrounded discount, rounded to four decimal places."""
    return F.round(gross_amount() * (1 - cap_discount(F.col("unit_price_discount"))), 4)


def amounts_within_tolerance(left: Column, right: Column) -> Column:
    """Return whether two amounts differ by at most ``TOLERANCE``."""
    return F.abs(left - right) <= TOLERANCE


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over rows matching ``where``, returning 0 instead of null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )


def mean_rate(weighted_sum: Column, weight: Column) -> Column:
    """Return ``weighted_sum / weight`` rounded to three decimal places, or 0 if undefined.

    Plain decimal division would round to seven places and then to three, turning 0.01249996 into
    0.013. Subtracting the remainder before dividing avoids double rounding, however large the rate is.
    """
    dividend = F.abs(weighted_sum) * 2000 + F.abs(weight)
    divisor = F.abs(weight) * 2
    thousandths = F.try_divide(
        dividend - F.try_mod(dividend, divisor), divisor
    ).try_cast("decimal(32,0)")
    signed_unit = F.when(
        (weighted_sum < 0) != (weight < 0), Decimal("-0.001")
    ).otherwise(Decimal("0.001"))
    # High-precision decimal division is slow, so skip it when there is no discount.
    return (
        F.when(weighted_sum == 0, 0)
        .when(weight != 0, thousandths * signed_unit)
        .otherwise(0)
        .cast("decimal(32,3)")
    )
