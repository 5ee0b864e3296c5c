from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.curated.overlay import resolve_source_parents
from orderloom.curated.specs import SALES_ORDER, SALES_ORDER_LINE
from orderloom.quality import governed, queries, repair, screening, violations
from orderloom.quality.governed import GovernedTable
from orderloom.quality.rules import Check, ForeignKey
from orderloom.quality.violations import RuleViolationError
from orderloom.sources.literals import create_literal_df
from tests.books import NOON
from tests.compare import collect_rows, collect_sorted_rows, fetch_duckdb_rows

VALID_LINE = dict(
    order_id=101,
    line_number=1,
    product_id=1,
    quantity=5,
    unit_price="100",
    discount_rate="0.1",
    promo_code=None,
)


@pytest.fixture
def lines(shop, warehouse):
    table = GovernedTable(
        SALES_ORDER_LINE, warehouse.table("lines"), resolve_source_parents(shop)
    )
    table.create()
    return table


def make_candidate_lines(spark, *overrides):
    """Build a DataFrame with one order line per dict of overrides, using VALID_LINE as the defaults."""
    schema = (
        "order_id bigint, line_number int, product_id bigint, quantity bigint, unit_price string, "
        "discount_rate string, promo_code string"
    )
    df = create_literal_df(
        spark,
        [tuple({**VALID_LINE, **override}.values()) for override in overrides],
        schema,
    )
    return df.withColumns(
        {
            name: F.col(name).cast("decimal(19,4)")
            for name in ("unit_price", "discount_rate")
        }
    )


def test_append_fills_defaults_and_stores_line_amount(spark, lines):
    lines.append(make_candidate_lines(spark, {}), NOON)
    lines.append(
        make_candidate_lines(spark, {"line_number": 2}).drop("discount_rate"), NOON
    )
    assert collect_sorted_rows(
        lines.read(), "line_number", "discount_rate", "created_at", "line_amount"
    ) == [
        (1, Decimal("0.1"), NOON, 450),
        (2, 0, NOON, 500),
    ]


def test_append_rejects_entire_batch_and_reports_all_violations(spark, lines):
    overrides = [
        {},
        {"order_id": 999},
        {"product_id": 999},
        {"quantity": -1},
        {"quantity": 2**31},
        {"unit_price": "0.0099"},
        {"discount_rate": "0.501"},
        {"discount_rate": None},
        {"promo_code": "A B"},
        {"promo_code": "A" * 33},
        {"line_number": 0},
        {"line_number": 1},
    ]
    with pytest.raises(RuleViolationError) as exc_info:
        lines.append(
            make_candidate_lines(
                spark,
                *(
                    {"line_number": number, **override}
                    for number, override in enumerate(overrides, 1)
                ),
            )
        )
    violated_rules = [
        "quantity:overflow",
        "discount_rate:null",
        "promo_code:too_long",
        *SALES_ORDER_LINE.rule_names,
    ]
    assert exc_info.value.violations == {**dict.fromkeys(violated_rules, 1), "PK": 2}
    assert lines.read().isEmpty()


def test_append_rejects_existing_primary_key(spark, lines):
    lines.append(make_candidate_lines(spark, {}))
    with pytest.raises(RuleViolationError, match="PK"):
        lines.append(make_candidate_lines(spark, {"quantity": 6}))


def test_append_rejects_missing_required_and_unknown_columns(spark, lines):
    with pytest.raises(ValueError, match="needs quantity"):
        lines.append(make_candidate_lines(spark, {}).drop("quantity"))
    with pytest.raises(ValueError, match="no column colour"):
        lines.append(make_candidate_lines(spark, {}).withColumn("colour", F.lit("red")))


def test_foreign_key_is_trusted_only_after_revalidation_without_orphans(spark, lines):
    def get_fk_status():
        status_df = lines.status().filter("rule_name = 'FK_Order'")
        return collect_rows(status_df, "violations", "is_disabled", "is_not_trusted")[0]

    lines.disable("FK_Order")
    lines.append(make_candidate_lines(spark, {}, {"order_id": 999_999}))
    assert lines.revalidate("FK_Order").broken == {"FK_Order": 1}
    assert get_fk_status() == (1, True, True)
    assert collect_rows(lines.orphans("FK_Order"), "order_id") == [(999_999,)]
    lines.delete(F.col("order_id") == 999_999)
    lines.enable("FK_Order")
    assert get_fk_status() == (0, False, True)
    assert not lines.revalidate("FK_Order").broken
    assert get_fk_status() == (0, False, False)
    assert lines.read().count() == 1


def test_new_or_modified_rule_is_untrusted_until_all_rows_pass(spark, lines):
    lines.append(make_candidate_lines(spark, {}))
    stricter_spec = SALES_ORDER_LINE.with_rules(
        [Check("Qty", "quantity > 1"), Check("Cheap", "unit_price < 50")]
    )
    table = GovernedTable(stricter_spec, lines.stored, lines.parents)
    assert table.untrusted_rules() == {"Qty", "Cheap"}
    table.revalidate()
    assert table.untrusted_rules() == {"Cheap"}


def test_add_rules_persists_only_accepted_rules(spark, lines):
    lines.append(make_candidate_lines(spark, {}))
    quantity_check = Check("Small", "quantity < 9")
    price_check = Check("Cheap", "unit_price < 50")
    assert collect_rows(
        lines.add_rules(quantity_check, price_check), "outcome", "is_enforced"
    ) == [("added", True), ("refused", False)]
    reopened_table = GovernedTable(SALES_ORDER_LINE, lines.stored, lines.parents)
    assert collect_rows(reopened_table.add_rules(quantity_check), "outcome") == [
        ("exists",)
    ]
    assert collect_rows(
        reopened_table.add_rules(Check("Small", "quantity < 3")), "outcome"
    ) == [("refused",)]
    assert (
        reopened_table.spec.rules == (*SALES_ORDER_LINE.rules, quantity_check)
        and not reopened_table.untrusted_rules()
    )
    with pytest.raises(RuleViolationError, match="Small"):
        reopened_table.append(
            make_candidate_lines(spark, {"line_number": 2, "quantity": 9})
        )


def test_foreign_key_lifecycle_validates_stored_rows_at_most_once(
    spark, sample_folder, monkeypatch
):
    validated_files = []

    def validate_spy(df, rules, *args):
        result = violations.validate(df, rules, *args)
        validated_files.extend(df.inputFiles() if rules else [])
        return result

    monkeypatch.setattr(governed, "validate", validate_spy)
    queries.foreign_key_lifecycle(spark, sample_folder)
    assert validated_files and len(validated_files) == len(set(validated_files))


def test_disable_rejects_unknown_rule(lines):
    with pytest.raises(KeyError, match="FK_Ordre"):
        lines.disable("FK_Ordre")


def test_order_checks_detect_invalid_channel_and_timestamps(spark):
    orders_df = create_literal_df(
        spark,
        [
            (1, 1, NOON, 1, "WEB", NOON),
            (2, 1, NOON, 1, "B2B", datetime(2014, 1, 1)),
            (3, 1, NOON, None, None, None),
        ],
        "order_id int, customer_id int, order_date timestamp_ntz, total_due int, "
        "channel string, updated_at timestamp_ntz",
    )
    violations_df = violations.check_violations(
        SALES_ORDER.complete(orders_df, NOON), SALES_ORDER.rules_of(Check)
    )
    assert collect_sorted_rows(violations_df, "order_id", "rule_name") == [
        (1, "Channel"),
        (2, "Timestamps"),
    ]


def test_partially_null_composite_foreign_key_is_not_orphaned(spark):
    child_df = create_literal_df(spark, [(1, 1), (1, 2), (2, None)], "a int, b int")
    parent_df = create_literal_df(spark, [(1, 1), (2, 2)], "x int, y int")
    assert collect_rows(
        violations.orphans(
            child_df, ForeignKey("FK", ("a", "b"), "parent", ("x", "y")), parent_df
        )
    ) == [(1, 2)]


def test_repair_quarantines_all_orphans_without_losing_rows(shop, warehouse):
    assert collect_sorted_rows(repair.repair_orphans(shop, warehouse)) == [
        ("order_detail", 9, "order_removed", 107),
        ("order_header", 107, "customer_absent", 99),
    ]
    valid_dfs = {
        name: warehouse.table(name).read() for name in ("order_header", "order_detail")
    }
    for name, valid_df in valid_dfs.items():
        quarantined_df = warehouse.quarantine(name).read().drop("reason", "missing_key")
        assert collect_sorted_rows(
            valid_df.union(quarantined_df)
        ) == collect_sorted_rows(shop.table(name))
    assert repair.repair_orphans(shop.replacing(**valid_dfs), warehouse).isEmpty()


def test_delete_keeps_rows_with_null_predicate_and_is_idempotent(shop, warehouse):
    orders = warehouse.table("orders")
    lines = warehouse.table("lines")
    orders.replace(shop.orders)
    lines.replace(shop.lines)
    for _ in range(2):
        repair.delete_orders(orders, lines, F.col("territory_id") == 1)
        for table, source_df in ((orders, shop.orders), (lines, shop.lines)):
            assert collect_sorted_rows(table.read()) == collect_sorted_rows(
                source_df.filter("order_id NOT IN (101, 104, 105)")
            )


@pytest.mark.parametrize("data", ["sample_folder", "awkward_folder"])
def test_key_profile_is_exact_except_for_approx_distinct_counts(spark, request, data):
    folder = request.getfixturevalue(data)
    profile = collect_rows(queries.key_profile(spark, folder))
    assert len(profile) == sum(map(len, screening.KEY_COLUMNS.values()))
    for table, column, *metrics, approx_distinct in profile:
        sql = f"""SELECT count(*), count(*) - count(key), min(key), max(key), count(DISTINCT key)
                  FROM (SELECT {column} AS key FROM {table})"""
        *expected_metrics, exact_distinct = fetch_duckdb_rows(folder, sql)[0]
        assert metrics == expected_metrics
        assert abs(approx_distinct - exact_distinct) <= max(0.03 * exact_distinct, 1)
