"""Customer display names and segments. The reports intentionally use three different naming rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _person_name() -> Column:
    return F.concat("first_name", F.lit(" "), "last_name")


def store_or_person_name() -> Column:
    """Return the store name, falling back to the person's full name. Null if neither is available."""
    return F.coalesce("store_name", _person_name())


def person_or_store_name() -> Column:
    """Return the person's full name, falling back to the store name."""
    return F.coalesce(_person_name(), "store_name")


def shipping_name() -> Column:
    """Return the store name, falling back to the non-null parts of the person's name. Never null."""
    return F.coalesce(
        "store_name", F.concat_ws("", "first_name", F.lit(" "), "last_name")
    )


def segment() -> Column:
    """Return ``Consumer`` if ``person_id`` is set, ``Store`` if only ``store_id`` is set, otherwise ``Unknown``."""
    return (
        F.when(F.col("person_id").isNotNull(), "Consumer")
        .when(F.col("store_id").isNotNull(), "Store")
        .otherwise("Unknown")
    )
