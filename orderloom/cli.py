"""The ``orderloom`` command-line interface."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from orderloom.curated.overlay import Overlay
from orderloom.curated.specs import CURATED_TABLES
from orderloom.curated.staging import LoadWindow
from orderloom.plans.nightly import REPORTS, run_nightly
from orderloom.quality.screening import row_counts
from orderloom.quality.violations import RuleViolationError
from orderloom.reports import exceptions, sql_access
from orderloom.session import build_session
from orderloom.sources.order_book import MissingTableError, OrderBook
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming import feed, fulfilment, orders
from orderloom.streaming.runner import StreamRunner

_CHANNELS = {"online": True, "offline": False, "both": None}

# Streaming jobs, keyed by target table name.
_STREAMS = {
    feed.INGESTED_LINES_TABLE: feed.start_line_ingest,
    feed.LATEST_LINES_TABLE: feed.start_line_upsert,
    fulfilment.READY_ORDERS_TABLE: fulfilment.start_ready_orders,
    fulfilment.LINE_ALERTS_TABLE: fulfilment.start_line_alerts,
    fulfilment.EXCEPTION_TREND_TABLE: fulfilment.start_exception_trend,
    orders.CUSTOMER_ACTIVITY_TABLE: orders.start_customer_activity,
    orders.ORDER_VOLUME_TABLE: orders.start_rolling_order_volume,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, save its result or print the first rows, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    book = OrderBook.from_parquet(build_session(), args.source)
    try:
        result = args.run(book, args)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.rows, truncate=60)
    except (MissingTableError, RuleViolationError) as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0


def _run_nightly_command(book: OrderBook, args: argparse.Namespace) -> DataFrame:
    return run_nightly(book, Warehouse(book.spark, args.warehouse), args.as_of)


def _run_report_command(book: OrderBook, args: argparse.Namespace) -> DataFrame:
    return REPORTS[args.name](book, args.as_of)


def _run_exceptions_command(book: OrderBook, args: argparse.Namespace) -> DataFrame:
    report = exceptions.exception_report(
        book, args.type, args.region, args.promo, args.as_of
    )
    return report.totals() if args.totals else report.rows()


def _run_sql_command(book: OrderBook, args: argparse.Namespace) -> DataFrame:
    sql_access.register_ready_to_ship(book)
    sql_access.register_order_exceptions(book)
    sql_access.register_never_sold(book)
    sql_access.create_conversion_gap_view(book, "conversion_gap", args.as_of)
    if args.warehouse:
        Overlay(book, Warehouse(book.spark, args.warehouse)).publish_to_sql()
    return book.spark.sql(args.statement)


def _run_load_command(book: OrderBook, args: argparse.Namespace) -> DataFrame:
    overlay = Overlay(book, Warehouse(book.spark, args.warehouse))
    if args.window:
        overlay.load_window(LoadWindow(*args.window, _CHANNELS[args.channel]))
    elif args.strict:
        overlay.load_strict()
    else:
        overlay.load_full()
    return row_counts(
        {spec.name: overlay.table(spec).read() for spec in CURATED_TABLES}
    )


def _run_validate_command(book: OrderBook, args: argparse.Namespace) -> DataFrame:
    return Overlay(book, Warehouse(book.spark, args.warehouse)).revalidate()


def _run_stream_command(book: OrderBook, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(book.spark, args.warehouse)
    _STREAMS[args.name](
        StreamRunner(args.source, warehouse, args.poll)
    ).awaitTermination()
    return warehouse.table(args.name).read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "orderloom", description="Order reports, loads and checks on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler,
        summary: str,
        *,
        needs_warehouse: bool = False,
        accepts_as_of: bool = False,
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--source", required=True, help="folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="number of result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder instead",
        )
        if needs_warehouse:
            subparser.add_argument(
                "--warehouse",
                required=True,
                help="folder for stored tables and exports",
            )
        if accepts_as_of:
            subparser.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                help="report time; now if left out",
            )
        return subparser

    add_command(
        "nightly",
        _run_nightly_command,
        "load, check, report and export; resumes a stopped run",
        needs_warehouse=True,
        accepts_as_of=True,
    )
    add_command(
        "report", _run_report_command, "show a report", accepts_as_of=True
    ).add_argument("name", choices=REPORTS)

    exceptions_parser = add_command(
        "exceptions",
        _run_exceptions_command,
        "show the exceptions of the last 48 hours",
        accepts_as_of=True,
    )
    exceptions_parser.add_argument("--type", help="only this exception type")
    exceptions_parser.add_argument("--region", help="only accounts of this territory")
    exceptions_parser.add_argument(
        "--promo", help="only promo codes that contain this pattern"
    )
    exceptions_parser.add_argument(
        "--totals",
        action="store_true",
        help="show the row count and total revenue at risk",
    )

    summary = "query ready_to_ship(), order_exceptions(), never_sold() and the conversion_gap view"
    sql_parser = add_command("sql", _run_sql_command, summary, accepts_as_of=True)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--warehouse", help="also query this warehouse's curated_<table> views"
    )

    load_parser = add_command(
        "load",
        _run_load_command,
        "rebuild the curated tables, quarantining bad rows",
        needs_warehouse=True,
    )
    mode_group = load_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--strict", action="store_true", help="write nothing if any row breaks a rule"
    )
    mode_group.add_argument(
        "--window", nargs=2, type=date.fromisoformat, metavar=("START", "END")
    )
    load_parser.add_argument(
        "--channel", choices=_CHANNELS, default="online", help="the window's channel"
    )

    add_command(
        "validate",
        _run_validate_command,
        "test all rules of the curated tables",
        needs_warehouse=True,
    )

    stream_parser = add_command(
        "stream",
        _run_stream_command,
        "keep a table current as source files arrive",
        needs_warehouse=True,
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--poll", help="keep running and look for files this often, e.g. '1 minute'"
    )
    return parser
