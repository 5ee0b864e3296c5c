"""A warehouse's curated tables and their load strategies.

Every load stages and validates all its rows before it publishes the first table, and then publishes parents
before children. A load that fails or is interrupted during staging leaves the existing tables unchanged.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame

from orderloom.curated import derive, staging
from orderloom.curated.reconcile import line_sums, find_total_mismatches
from orderloom.curated.specs import (
    CURATED_TABLES,
    CUSTOMER,
    PRODUCT,
    SALES_ORDER,
    SALES_ORDER_LINE,
    SOURCE_PREFIX,
)
from orderloom.functions.clock import resolve_load_time
from orderloom.functions.money import total
from orderloom.operators.joins import is_broadcastable
from orderloom.quality.governed import GovernedTable
from orderloom.quality.quarantine import StagedSplit, stage_split
from orderloom.quality.rules import ForeignKey, PrimaryKey, TableSpec
from orderloom.quality.violations import (
    ParentLookup,
    RuleViolationError,
    Tally,
    validate,
    with_broken_rules,
    with_orphan_flags,
)
from orderloom.session import materialize, run_concurrently
from orderloom.sources import layout
from orderloom.sources.order_book import OrderBook
from orderloom.sources.tables import StagedWrite, StoredTable
from orderloom.sources.warehouse import Warehouse

MISMATCHES = "order_total_mismatches"

# Access paths for the order and line tables, each with the sort columns of its files.
ACCESS_PATHS = {
    "customer": (SALES_ORDER, layout.BY_CUSTOMER),
    "territory": (SALES_ORDER, layout.BY_TERRITORY),
    "promo": (SALES_ORDER, layout.BY_PROMO),
    "order": (SALES_ORDER_LINE, layout.BY_ORDER),
    "product": (SALES_ORDER_LINE, layout.BY_PRODUCT),
}

# Sort orders of the base tables. Every other access path is a sorted copy.
_OWN_LAYOUTS = {
    SALES_ORDER.name: layout.BY_CUSTOMER,
    SALES_ORDER_LINE.name: layout.BY_ORDER,
}
_COPIED_PATHS = [
    path
    for path, (spec, columns) in ACCESS_PATHS.items()
    if columns != _OWN_LAYOUTS[spec.name]
]

# The source table for each curated parent table.
_PARENT_SOURCES = {
    CUSTOMER.name: "customer_account",
    PRODUCT.name: "product",
    SALES_ORDER.name: "order_header",
}

# Foreign key columns that pass through from the source unchanged.
_SOURCE_POINTERS = {
    SALES_ORDER.name: {"customer_id"},
    SALES_ORDER_LINE.name: {"order_id", "product_id"},
}

# A window load quarantines no rows and enforces only these rules.
_WINDOW_RULES = ("PK", "FK_Order")

T = TypeVar("T")


class LoadRejectedError(RuleViolationError):
    """Raised when a load fails validation and publishes nothing. ``tallies`` holds each table's results."""

    def __init__(self, tallies: Mapping[str, Tally]):
        self.tallies = dict(tallies)
        violations = {
            f"{table}.{rule}": count
            for table, tally in tallies.items()
            for rule, count in tally.broken.items()
        }
        super().__init__("The load", violations)


def resolve_source_parents(book: OrderBook) -> ParentLookup:
    """Return a lookup that resolves the curated tables' foreign keys against their source tables."""
    return lambda name: book.table(
        _PARENT_SOURCES.get(name) or name.removeprefix(SOURCE_PREFIX)
    )


@dataclass(frozen=True)
class Overlay:
    """The curated tables built from the order ``book`` and stored in ``warehouse``."""

    book: OrderBook
    warehouse: Warehouse

    def table(self, spec: TableSpec) -> GovernedTable:
        """Return a curated table whose foreign keys reference the other stored tables."""
        return GovernedTable(spec, self.warehouse.table(spec.name), self._parents({}))

    def create_empty(self) -> None:
        """Create the four empty tables, children first so that an interruption cannot leave orphan rows."""
        self.book.require(_PARENT_SOURCES[CUSTOMER.name], _PARENT_SOURCES[PRODUCT.name])
        for spec in reversed(CURATED_TABLES):
            self.table(spec).create()

    def read_by(self, path: str) -> DataFrame:
        """Read a table's current rows from the files sorted for one of the ``ACCESS_PATHS``.

        Falls back to the base table if the sorted copy is missing or stale.
        """
        table = self.warehouse.table(ACCESS_PATHS[path][0].name)
        sorted_copy = self._copy(path)
        return (
            sorted_copy
            if sorted_copy.notes().get("copy_of") == table.folders()
            else table
        ).read()

    def publish_to_sql(self, prefix: str = "curated_") -> None:
        """Register each table's current rows as a session view, named ``prefix`` plus the table name."""
        for spec in CURATED_TABLES:
            self.warehouse.table(spec.name).show_as(prefix + spec.name)

    def judged(
        self, spec: TableSpec, rows: DataFrame, staged_parents: Mapping[str, DataFrame]
    ) -> DataFrame:
        """Add ``broken_rules`` to rows derived from the book and conform them to the table's schema.

        ``staged_parents`` overrides the stored parent tables in foreign key checks.
        """
        source_keys = {
            SALES_ORDER.name: self.book.orders.select("customer_id"),
            SALES_ORDER_LINE.name: self.book.lines.select("product_id"),
        }
        rules = self.table(spec).spec.rules
        parents = self._parents(staged_parents)
        return spec.conform(
            with_broken_rules(
                rows, rules, parents, spec.fields, origin=source_keys.get(spec.name)
            )
        )

    def load_full(
        self, loaded_at: datetime | None = None, all_paths: bool | None = None
    ) -> None:
        """Rebuild the tables from all source rows, and quarantine the rows that violate a rule.

        Quarantining an order cascades to its lines. A duplicate key cannot be attributed to one row, so it fails
        the load. Orders whose total differs from their loaded lines are recorded in a separate table.
        ``all_paths`` also writes the sorted copies for :meth:`read_by`; None refreshes only existing copies.
        """
        book, loaded_at = self.book.sized(), resolve_load_time(loaded_at)
        sized_overlay = Overlay(book, replace(self.warehouse, spark=book.spark))
        splits: dict[str, StagedSplit] = {}
        valid_dfs: dict[str, DataFrame] = {}
        tallies: dict[str, Tally] = {}
        auxiliary_writes: dict[str, StagedWrite] = {}

        def run_parallel(*actions: Callable[[], T]) -> list[T]:
            return run_concurrently(self.book.spark, actions)

        def stage_table(
            spec: TableSpec, candidates: DataFrame, range_partitioned: bool = False
        ) -> None:
            checked_df = sized_overlay.judged(spec, candidates, valid_dfs)
            sort_columns = _get_sort_columns(spec)
            if spec is SALES_ORDER:
                # Range partitioning needs a sampling pass, which would otherwise aggregate all lines a second time.
                checked_df = materialize(checked_df, "zstd")
            partitioned_df = (
                _recompute_columns(spec, checked_df.repartitionByRange(*sort_columns))
                if sort_columns and not range_partitioned
                else checked_df
            )
            splits[spec.name] = stage_split(
                self.warehouse,
                spec.name,
                partitioned_df,
                "broken_rules",
                order=sort_columns,
            )
            valid_dfs[spec.name] = sized_overlay.warehouse.table(spec.name).preview(
                splits[spec.name].staged_kept
            )

        def flag_orphans(
            spec: TableSpec, source_df: DataFrame
        ) -> tuple[DataFrame, list[str]]:
            rules = self.table(spec).spec.rules_of(ForeignKey)
            source_rules = [
                rule
                for rule in rules
                if _SOURCE_POINTERS[spec.name].issuperset(rule.columns)
            ]
            return with_orphan_flags(
                source_df, source_rules, sized_overlay._parents(valid_dfs)
            )

        def stage_orders() -> None:
            headers, flag_columns = flag_orphans(SALES_ORDER, book.orders)
            stage_table(
                SALES_ORDER,
                derive.build_sales_orders(
                    book.replacing(order_header=headers), loaded_at, flag_columns
                ),
            )

        def stage_lines() -> None:
            details, flag_columns = flag_orphans(SALES_ORDER_LINE, book.lines)
            # The line-numbering shuffle also range-partitions the output, unless a later join could reshuffle it.
            all_fks_checked = len(flag_columns) == len(
                self.table(SALES_ORDER_LINE).spec.rules_of(ForeignKey)
            )
            range_partitioned = all_fks_checked and is_broadcastable(book.offers)
            lines = derive.build_sales_order_lines(
                book.replacing(order_detail=details),
                loaded_at,
                flag_columns,
                range_partitioned,
            )
            stage_table(SALES_ORDER_LINE, lines, range_partitioned)

        def validate_primary_key(spec: TableSpec) -> None:
            primary_keys = self.table(spec).spec.rules_of(PrimaryKey)
            tallies[spec.name] = validate(
                valid_dfs[spec.name], primary_keys, self._parents(valid_dfs)
            )

        def reconcile_and_validate_lines() -> None:
            # Each consumer shuffles only the columns it needs. Materialized sums would be reshuffled for the join.
            line_totals = line_sums(valid_dfs[SALES_ORDER_LINE.name])
            auxiliary_writes[MISMATCHES], line_count, (duplicate_count,) = run_parallel(
                lambda: self.warehouse.table(MISMATCHES).stage(
                    find_total_mismatches(valid_dfs[SALES_ORDER.name], line_totals)
                ),
                valid_dfs[SALES_ORDER_LINE.name].count,
                line_totals.agg(total("repeats")).first,
            )
            tallies[SALES_ORDER_LINE.name] = Tally(
                line_count, 0, {"PK": duplicate_count}
            )
            # The duplicate count covers only the declared primary key, not one that was added or altered later.
            if self.table(SALES_ORDER_LINE).spec.rules_of(
                PrimaryKey
            ) != SALES_ORDER_LINE.rules_of(PrimaryKey):
                validate_primary_key(SALES_ORDER_LINE)

        def stage_copy(path: str) -> None:
            spec, columns = ACCESS_PATHS[path]
            sorted_copy = self._copy(path)
            df = valid_dfs[spec.name]
            key = spec.rule("PK").columns
            staged_by_value = sorted_copy.stage_by_value(df, [*columns, *key])
            auxiliary_writes[path] = staged_by_value or sorted_copy.stage(
                _recompute_columns(spec, layout.cluster_by_layout(df, columns, key))
            )

        # Each step starts as soon as its upstream tables are staged.
        run_parallel(
            partial(stage_table, CUSTOMER, book.accounts),
            partial(stage_table, PRODUCT, book.products),
        )
        run_parallel(
            stage_orders,
            partial(validate_primary_key, CUSTOMER),
            partial(validate_primary_key, PRODUCT),
        )
        run_parallel(stage_lines, partial(validate_primary_key, SALES_ORDER))
        copy_paths = [
            path
            for path in _COPIED_PATHS
            if (self._copy(path).exists() if all_paths is None else all_paths)
        ]
        run_parallel(
            reconcile_and_validate_lines,
            *(partial(stage_copy, path) for path in copy_paths),
        )
        self._require(lambda spec: tallies[spec.name])
        for spec in CURATED_TABLES:
            splits[spec.name].publish(**self.table(spec).load_notes())
        for path in copy_paths:
            self._copy(path).publish(
                auxiliary_writes[path],
                copy_of=splits[ACCESS_PATHS[path][0].name].table.folders(),
            )
        self.warehouse.table(MISMATCHES).publish(auxiliary_writes[MISMATCHES])

    def load_strict(self, loaded_at: datetime | None = None) -> dict[str, Tally]:
        """Rebuild the tables only if no row violates a rule; otherwise raise before anything is written.

        Lines whose order or product is missing from the source are dropped before validation.
        """
        book = self.book.sized()
        candidates = _candidates(book, loaded_at)
        candidates[SALES_ORDER_LINE.name] = derive.drop_orphan_lines(
            book, candidates[SALES_ORDER_LINE.name]
        )

        def validate_table(spec: TableSpec) -> Tally:
            # Orphan lines were just dropped, so skip the lines' foreign keys. The other parents are loaded
            # unfiltered, and their keys are far cheaper to read from the source.
            satisfied_rules = (
                SALES_ORDER_LINE.rules_of(ForeignKey)
                if spec.name == SALES_ORDER_LINE.name
                else []
            )
            rules = [rule for rule in spec.rules if rule not in satisfied_rules]
            return validate(
                candidates[spec.name], rules, resolve_source_parents(book), spec.fields
            )

        tallies = self._require(validate_table)
        self._publish(self._stage(candidates), unproven=lambda spec: ())
        return tallies

    def load_unchecked(self, loaded_at: datetime | None = None) -> None:
        """Rebuild the tables from all source rows with every rule disabled, to be revalidated later."""
        self._publish(
            self._stage(_candidates(self.book.sized(), loaded_at)),
            unproven=lambda spec: spec.rule_names,
        )

    def load_window(
        self, window: staging.LoadWindow, loaded_at: datetime | None = None
    ) -> None:
        """Overwrite the tables with the staged rows of one load window, preserving their flags and amounts.

        Only the primary keys and the line-to-order foreign key are validated. The other rules are left disabled.
        """
        loaded_at = resolve_load_time(loaded_at)
        extra_columns = (
            "detail_id",
            "unit_price_discount",
            "line_amount_full",
            "line_amount_net",
        )
        window_book = self.book.narrowed(window.holds_order(), reused=True)
        lines = derive.assign_line_numbers(
            staging.build_line_facts(window_book.lines), *extra_columns
        )
        staged = self._stage(
            {
                CUSTOMER.name: staging.build_staged_customers(self.book, window),
                PRODUCT.name: staging.build_staged_products(self.book),
                SALES_ORDER.name: SALES_ORDER.complete(
                    staging.build_order_facts(window_book), loaded_at
                ),
                SALES_ORDER_LINE.name: SALES_ORDER_LINE.complete(
                    lines, loaded_at, extra_columns
                ),
            }
        )
        staged_dfs = {
            name: self.warehouse.table(name).preview(staged[name]) for name in staged
        }

        def validate_keys(spec: TableSpec) -> Tally:
            rules = [rule for rule in spec.rules if rule.name in _WINDOW_RULES]
            return validate(staged_dfs[spec.name], rules, self._parents(staged_dfs))

        tallies = self._require(validate_keys)
        self._publish(
            staged,
            unproven=lambda spec: set(spec.rule_names)
            - set(tallies[spec.name].violations),
        )

    def delete(self, spec: TableSpec, condition: Column) -> None:
        """Delete the rows matching ``condition``, or raise if an enabled foreign key references any of them."""
        rows_to_delete = self.table(spec).read().filter(condition)
        reference_counts = {
            f"{child.spec.name}.{rule.name}": child.read()
            .join(rows_to_delete, list(rule.columns), "left_semi")
            .count()
            for child in map(self.table, CURATED_TABLES)
            for rule in child.spec.rules_of(ForeignKey)
            if rule.parent == spec.name and rule.name not in child.disabled_rules()
        }
        if violations := {
            name: count for name, count in reference_counts.items() if count
        }:
            raise RuleViolationError(f"The delete from {spec.name}", violations)
        self.table(spec).delete(condition)

    def revalidate(self) -> DataFrame:
        """Validate all rules against the stored rows, re-enable those that pass, and report each rule's status."""
        tallies = self._each(lambda spec: self.table(spec).revalidate())
        statuses = [
            self.table(spec).status(tallies[spec.name]) for spec in CURATED_TABLES
        ]
        return reduce(DataFrame.union, statuses)

    def _parents(self, staged_parents: Mapping[str, DataFrame]) -> ParentLookup:
        def resolve_parent(name: str) -> DataFrame:
            if name.startswith(SOURCE_PREFIX):
                return self.book.table(name.removeprefix(SOURCE_PREFIX))
            return (
                staged_parents[name]
                if name in staged_parents
                else self.warehouse.table(name).read()
            )

        return resolve_parent

    def _stage(self, rows: Mapping[str, DataFrame]) -> dict[str, StagedWrite]:
        def stage_table(spec: TableSpec) -> StagedWrite:
            conformed = spec.conform(rows[spec.name])
            sort_columns = _get_sort_columns(spec)
            return self.warehouse.table(spec.name).stage(
                conformed.orderBy(*sort_columns) if sort_columns else conformed
            )

        return self._each(stage_table)

    def _copy(self, path: str) -> StoredTable:
        return self.warehouse.table(f"{ACCESS_PATHS[path][0].name}_by_{path}")

    def _require(self, validator: Callable[[TableSpec], Tally]) -> dict[str, Tally]:
        tallies = self._each(validator)
        if any(tally.broken for tally in tallies.values()):
            raise LoadRejectedError(tallies)
        return tallies

    def _publish(
        self,
        staged: Mapping[str, StagedWrite],
        unproven: Callable[[TableSpec], Collection[str]],
    ) -> None:
        for table in map(self.table, CURATED_TABLES):
            table.stored.publish(
                staged[table.declared.name], **table.load_notes(unproven(table.spec))
            )

    def _each(self, action: Callable[[TableSpec], T]) -> dict[str, T]:
        """Run ``action`` for the four tables concurrently, and key the results by table name."""
        results = run_concurrently(
            self.book.spark,
            [partial(action, self.table(spec).spec) for spec in CURATED_TABLES],
        )
        return {spec.name: result for spec, result in zip(CURATED_TABLES, results)}


def _candidates(book: OrderBook, loaded_at: datetime | None) -> dict[str, DataFrame]:
    orders, lines = derive.build_orders_and_lines(book, resolve_load_time(loaded_at))
    return {
        CUSTOMER.name: book.accounts,
        PRODUCT.name: book.products,
        SALES_ORDER.name: orders,
        SALES_ORDER_LINE.name: lines,
    }


def _recompute_columns(spec: TableSpec, shuffled_df: DataFrame) -> DataFrame:
    """Recompute the derived columns so that Spark can prune them from the preceding shuffle."""
    return spec.conform(shuffled_df.withColumns(spec.computed))


def _get_sort_columns(spec: TableSpec) -> list[str]:
    """Return a base table's sort columns, if any. The primary key comes last to spread skewed values across files."""
    columns = _OWN_LAYOUTS.get(spec.name)
    return list(dict.fromkeys([*columns, *spec.rule("PK").columns])) if columns else []
