import os
from pathlib import Path

import pytest

from orderloom import OrderBook, Warehouse, build_session
from tests import books


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run a lot of generated code only once, so full JIT optimisation costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return books.write_order_book(
        tmp_path_factory.mktemp("awkward"), **books.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def shop_folder(tmp_path_factory):
    return books.write_order_book(
        tmp_path_factory.mktemp("shop"), **books.make_shop_tables()
    )


@pytest.fixture(scope="session")
def shop(spark, shop_folder):
    return OrderBook.from_parquet(spark, shop_folder)


@pytest.fixture
def make_book(spark, tmp_path_factory):
    """Return a factory that builds an order book from lists of rows. Omitted tables are empty."""
    return lambda **tables: OrderBook.from_parquet(
        spark, books.write_order_book(tmp_path_factory.mktemp("book"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session configs for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
