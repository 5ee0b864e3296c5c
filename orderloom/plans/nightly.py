"""Nightly pipeline that loads and validates the curated tables and writes all reports and exports."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.curated.overlay import MISMATCHES, Overlay
from orderloom.curated.reconcile import get_largest_mismatches
from orderloom.curated.specs import CURATED_TABLES
from orderloom.functions.clock import resolve_report_time
from orderloom.reports import catalog, customers, exceptions, exports, shipping
from orderloom.reports.top_orders import top_orders
from orderloom.session import run_concurrently
from orderloom.sources.folders import Folder
from orderloom.sources.literals import create_literal_df
from orderloom.sources.order_book import OrderBook
from orderloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_AS_OF = "_as_of"
_FINISHED = "_finished"

# A step is an idempotent write that returns its row count.
Step = Callable[[], int]

# Reports that need only the order book and a report time, keyed by output table name.
REPORTS: Mapping[str, Callable[[OrderBook, datetime | None], DataFrame]] = {
    "ready_to_ship_last_24h": lambda book, as_of: shipping.ready_to_ship(
        book, last_24h=True, as_of=as_of
    ),
    "ready_to_ship_today": lambda book, as_of: shipping.ready_to_ship(
        book, last_24h=False, as_of=as_of
    ),
    "order_hold_reasons": shipping.hold_reasons,
    "order_promo_codes": lambda book, _: shipping.order_promo_codes(book),
    "ready_orders_with_exceptions": exceptions.ready_orders_with_exceptions,
    "daily_exception_trend": lambda book, _: exceptions.daily_exception_trend(book),
    "conversion_gap": customers.conversion_gap,
    "conversion_gap_preview": lambda book, as_of: customers.preview(
        customers.conversion_gap(book, as_of)
    ),
    "customer_directory": lambda book, _: customers.customer_directory(book),
    "never_sold_this_week": lambda book, as_of: catalog.never_sold(
        book, rolling_7=False, as_of=as_of
    ),
    "never_sold_last_7_days": lambda book, as_of: catalog.never_sold(
        book, rolling_7=True, as_of=as_of
    ),
    "sellable_catalog": catalog.sellable_catalog,
    "top_orders": lambda book, _: top_orders(book),
}


def run_nightly(
    book: OrderBook,
    warehouse: Warehouse,
    as_of: datetime | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Run all steps for one report time and return each step's ``outcome`` and ``row_count``.

    Each completed step writes a marker file. To resume an interrupted run, pass the same ``as_of`` or omit it:
    completed steps are reported as ``skipped`` and the rest as ``done``. All runs write to the same tables, so
    only the latest run can be resumed.
    """
    markers, as_of = _resume_or_start_run(
        Folder(book.spark, f"{warehouse.root}/runs"), book.spark, as_of
    )
    log.info("Nightly run as of %s", as_of.isoformat())

    def run_step_if_pending(name: str, step: Step) -> tuple[str, str, int]:
        if markers.has(name):
            return name, "skipped", int(markers.read_text(name))
        row_count = step()
        markers.create_text(name, str(row_count))
        log.info("%s wrote %d rows", name, row_count)
        return name, "done", row_count

    def run_sequentially(steps: Mapping[str, Step]) -> list[tuple[str, str, int]]:
        return [run_step_if_pending(name, step) for name, step in steps.items()]

    sized_book = book.sized()
    # Reports read the source tables, so they do not depend on the curated load or on each other.
    step_groups = [
        _curated_steps(Overlay(sized_book, warehouse), loaded_at),
        _exception_steps(sized_book, warehouse, as_of),
        _export_steps(sized_book, warehouse, as_of),
        *(
            _table_steps(warehouse, {name: partial(report, sized_book, as_of)})
            for name, report in REPORTS.items()
        ),
    ]
    outcomes_by_group = run_concurrently(
        book.spark, [partial(run_sequentially, steps) for steps in step_groups]
    )
    if not markers.has(_FINISHED):
        markers.create_text(_FINISHED, "")
    outcomes = [
        outcome for group_outcomes in outcomes_by_group for outcome in group_outcomes
    ]
    return create_literal_df(
        book.spark, outcomes, "step string, outcome string, row_count bigint"
    )


def _resume_or_start_run(
    runs_folder: Folder, spark: SparkSession, as_of: datetime | None
) -> tuple[Folder, datetime]:
    """Resume the latest run or start a new one, and return its marker folder and report time."""
    latest_run_id = max(
        (int(name.split("/")[0]) for name in runs_folder.find(f"*/{_AS_OF}")), default=0
    )
    latest_markers = Folder(spark, runs_folder.path_of(f"{latest_run_id:06d}"))
    if latest_run_id:
        latest_as_of = datetime.fromisoformat(latest_markers.read_text(_AS_OF))
        if as_of == latest_as_of or (
            as_of is None and not latest_markers.has(_FINISHED)
        ):
            return latest_markers, latest_as_of
    markers = Folder(spark, runs_folder.path_of(f"{latest_run_id + 1:06d}"))
    as_of = resolve_report_time(spark, as_of)
    markers.create_text(_AS_OF, as_of.isoformat())
    return markers, as_of


def _curated_steps(overlay: Overlay, loaded_at: datetime | None) -> dict[str, Step]:
    tables = [overlay.warehouse.table(spec.name) for spec in CURATED_TABLES]

    def create_tables() -> int:
        # Existing tables keep serving the previous run's data until the load replaces it.
        if not all(table.exists() for table in tables):
            overlay.create_empty()
        return 0

    def load_tables() -> int:
        overlay.load_full(loaded_at, all_paths=True)
        return sum(table.read().count() for table in tables)

    checks = {
        "constraint_status": overlay.revalidate,
        "largest_total_mismatches": lambda: get_largest_mismatches(
            overlay.warehouse.table(MISMATCHES).read()
        ),
    }
    return {
        "create_curated_tables": create_tables,
        "load_curated_tables": load_tables,
        **_table_steps(overlay.warehouse, checks),
    }


def _exception_steps(
    book: OrderBook, warehouse: Warehouse, as_of: datetime
) -> dict[str, Step]:
    get_report = cache(
        lambda: exceptions.exception_report(book, as_of=as_of).computed()
    )
    table_builders = {
        "order_exceptions": lambda: get_report().rows(),
        "exception_totals": lambda: get_report().totals(),
        "exception_json_document": lambda: get_report().json_document(),
    }

    def export() -> int:
        return exports.export_exceptions(
            get_report().rows(), warehouse.export_path("order_exceptions")
        ).count()

    return {
        **_table_steps(warehouse, table_builders),
        "export_order_exceptions": export,
    }


def _export_steps(
    book: OrderBook, warehouse: Warehouse, as_of: datetime
) -> dict[str, Step]:
    writers = {
        "top_orders": exports.export_top_orders,
        "order_book": exports.export_order_book,
        "exception_history": partial(exports.export_exception_history, as_of=as_of),
    }

    def export(name: str) -> int:
        return writers[name](book, warehouse.export_path(name)).count()

    return {f"export_{name}": partial(export, name) for name in writers}


def _table_steps(
    warehouse: Warehouse, table_builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, Step]:
    def write_table(name: str) -> int:
        return warehouse.store(name, table_builders[name]()).count()

    return {name: partial(write_table, name) for name in table_builders}
