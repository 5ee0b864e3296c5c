from datetime import timedelta

import pytest

from orderloom import cli
from orderloom.plans import nightly
from tests.books import NOON
from tests.compare import collect_rows, collect_sorted_rows


def test_failed_run_resumes_with_remaining_steps(shop, warehouse, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(nightly.exports, "export_order_book", raise_connection_error)
        nightly.run_nightly(shop, warehouse, NOON)
    step_results = collect_rows(nightly.run_nightly(shop, warehouse))

    executed_steps = [step for step, outcome, _ in step_results if outcome == "done"]
    assert executed_steps == ["export_order_book", "export_exception_history"]
    row_counts = {step: row_count for step, _, row_count in step_results}
    assert set(nightly.REPORTS) < set(row_counts)
    assert {
        "exception_json_document",
        "conversion_gap_preview",
        "order_promo_codes",
    } < set(row_counts)
    assert (row_counts["load_curated_tables"], row_counts["constraint_status"]) == (
        4 + 5 + 6 + 7,
        21,
    )
    assert collect_sorted_rows(
        warehouse.table("ready_to_ship_last_24h").read(), "order_id"
    ) == [(101,), (102,), (105,)]
    assert collect_rows(warehouse.table("exception_totals").read()) == [(6, 25)]


def test_rerun_with_earlier_report_time_rewrites_results(shop, warehouse, monkeypatch):
    report = "ready_to_ship_last_24h"
    monkeypatch.setattr(nightly, "REPORTS", {report: nightly.REPORTS[report]})
    for builder_name in ("_curated_steps", "_exception_steps", "_export_steps"):
        monkeypatch.setattr(nightly, builder_name, lambda *_: {})
    report_times = (NOON, NOON + timedelta(days=9), NOON, NOON, None)
    outcomes = [
        collect_rows(nightly.run_nightly(shop, warehouse, as_of))[0][1:]
        for as_of in report_times
    ]
    assert outcomes == [
        ("done", 3),
        ("done", 0),
        ("done", 3),
        ("skipped", 3),
        ("done", 0),
    ]


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (["report", "conversion_gap"], "Bike Hub"),
        (["exceptions", "--type", "MissingCustomer", "--totals"], "45.0000"),
        (["sql", "SELECT max(segment) FROM conversion_gap"], "Store"),
    ],
)
def test_cli_prints_reports(spark, shop_folder, capsys, arguments, shown):
    assert (
        cli.main([*arguments, "--source", shop_folder, "--as-of", NOON.isoformat()])
        == 0
    )
    assert shown in capsys.readouterr().out


def test_cli_reports_violations_for_rejected_load(shop_folder, warehouse, capsys):
    assert (
        cli.main(
            ["load", "--strict", "--source", shop_folder, "--warehouse", warehouse.root]
        )
        == 1
    )
    assert "sales_order.FK_Customer" in capsys.readouterr().err


def test_cli_loads_and_validates_date_window(shop_folder, warehouse):
    path_args = ["--source", shop_folder, "--warehouse", warehouse.root]
    assert cli.main(["load", "--window", "2014-06-25", "2014-06-30", *path_args]) == 0
    assert collect_sorted_rows(warehouse.table("sales_order").read(), "order_id") == [
        (102,),
        (108,),
    ]
    assert cli.main(["validate", *path_args]) == 0


def test_cli_runs_stream_to_completion_and_saves_result(
    spark, shop_folder, warehouse, tmp_path
):
    path_args = [
        "--source",
        shop_folder,
        "--warehouse",
        warehouse.root,
        "--save",
        str(tmp_path / "alerts"),
    ]
    assert cli.main(["stream", "order_without_lines", *path_args]) == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "alerts")), "order_id") == [
        (103,)
    ]
