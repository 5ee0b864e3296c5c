"""Promo codes derived from an order line's special offer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import remove_spaces

SHORT_CODE_LENGTH = 12
CURATED_CODE_LENGTH = 32


def _short_description() -> Column:
    return F.substring(remove_spaces("description"), 1, SHORT_CODE_LENGTH)


def _offer_number() -> Column:
    return F.concat_ws("", F.lit("SO"), F.col("special_offer_id").cast("string"))


def shipping_code() -> Column:
    """Return the shortened description, even if blank. If it is null, fall back to ``SO`` plus the offer ID."""
    return F.coalesce(_short_description(), _offer_number())


def exception_code() -> Column:
    """Like :func:`shipping_code`, but also fall back to the offer ID when the description is blank."""
    return F.coalesce(F.nullif(_short_description(), F.lit("")), _offer_number())


def curated_code() -> Column:
    """Return the ``CATEGORY-TYPE`` code stored in the curated tables, or ``-`` for an unknown offer."""
    code = F.upper(remove_spaces(F.concat_ws("", "category", F.lit("-"), "type")))
    return F.substring(code, 1, CURATED_CODE_LENGTH)


def distinct_shipping_codes() -> Column:
    """Collect a group's distinct shipping codes into a sorted array. Its size is bounded by offers, not lines."""
    return F.sort_array(F.collect_set(shipping_code()))
