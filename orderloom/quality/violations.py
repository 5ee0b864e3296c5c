"""Find and count rule violations in any DataFrame."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.operators.joins import (
    absent_keys,
    detect_hot_keys,
    salted_join,
    with_presence,
    with_sparse_presence,
)
from orderloom.quality.rules import Check, Field, ForeignKey, PrimaryKey, Rule
from orderloom.session import run_concurrently

# Resolves the name of a foreign key's parent table to its DataFrame.
ParentLookup = Callable[[str], DataFrame]


class RuleViolationError(ValueError):
    """Raised when rows fail validation. ``violations`` maps each violated rule to its number of failing rows."""

    def __init__(self, subject: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{name} ({count} rows)" for name, count in self.violations.items()
        )
        super().__init__(f"{subject} breaks {details}.")


@dataclass(frozen=True)
class Tally:
    """Counts from a validation run. ``bad_rows`` excludes rows whose only violation is a duplicate key."""

    rows: int
    bad_rows: int
    violations: Mapping[str, int]

    @property
    def broken(self) -> dict[str, int]:
        """The non-zero violation counts."""
        return {name: count for name, count in self.violations.items() if count}

    def __add__(self, other: "Tally") -> "Tally":
        """Sum the counts of two validation runs that used the same checks and foreign keys."""
        violations = {
            name: count + other.violations[name]
            for name, count in self.violations.items()
        }
        return Tally(self.rows + other.rows, self.bad_rows + other.bad_rows, violations)


def key_violations(
    rows: DataFrame, key_columns: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Return one row per key that contains a null or is duplicated, with its ``row_count``."""
    key_counts = rows.groupBy(*key_columns).agg(
        F.count("*").alias("row_count"), *aggregations
    )
    violation = F.when(~_all_not_null(key_columns), "null_key").when(
        F.col("row_count") > 1, "duplicate_key"
    )
    return key_counts.withColumn("violation", violation).filter(
        F.col("violation").isNotNull()
    )


def orphans(rows: DataFrame, rule: ForeignKey, parent_df: DataFrame) -> DataFrame:
    """Return the rows that reference a missing parent. Rows with a hot key are salted by their first column."""
    child_df = rows.filter(_all_not_null(rule.columns))
    hot_keys = detect_hot_keys(child_df, rule.columns[0], parent_df)
    parent_keys = _parent_keys(rule, parent_df)
    return salted_join(
        child_df, parent_keys, rule.columns, hot_keys, "left_anti", rows.columns[0]
    ).select(rows.columns)


def check_violations(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per check constraint it violates, with the check's ``rule_name``."""
    return _explode_violations(
        rows, ["rule_name"], {(check.name,): _violates_check(check) for check in checks}
    )


def column_violations(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return each row once per column constraint it violates, with ``column_name`` and ``problem``."""
    return _explode_violations(
        rows, ["column_name", "problem"], _column_problems(rows, fields)
    )


def with_orphan_flags(
    rows: DataFrame, rules: Sequence[ForeignKey], parents: ParentLookup
) -> tuple[DataFrame, list[str]]:
    """Add an orphan flag per integer foreign key, and return the flagged DataFrame and the flag column names.

    ``rows`` should be cheap to scan. Very few non-orphan rows are shuffled. Downstream DataFrames carry the flags
    through to :func:`with_broken_rules`.
    """
    lookups = [
        partial(absent_keys, rows, _parent_keys(rule, parents(rule.parent)))
        for rule in rules
    ]
    missing_keys_by_flag = dict(
        zip(map(_orphan_flag_name, rules), run_concurrently(rows.sparkSession, lookups))
    )
    return with_sparse_presence(rows, missing_keys_by_flag), list(missing_keys_by_flag)


def with_broken_rules(
    rows: DataFrame,
    rules: Sequence[Rule],
    parents: ParentLookup,
    fields: Sequence[Field] = (),
    hot_keys: Mapping[str, Column | None] | None = None,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add ``broken_rules``: a comma-separated list of the row's violations, or null if it has none.

    Primary keys are skipped because they span multiple rows. ``hot_keys`` maps a foreign key's name to the
    skewed keys that need salting in the join to its parent.

    ``origin`` is a cheap-to-scan DataFrame with a subset of the columns of ``rows`` and all of their key values.
    Foreign keys on those columns are looked up from ``origin``, so ``rows`` is joined only to the missing keys
    and is not shuffled unless there are many. Flags from :func:`with_orphan_flags` skip that join and are dropped.
    """
    flagged_df, orphan_conditions = _join_parent_keys(
        rows, rules, parents, hot_keys or {}, origin
    )
    violation_names = _names(
        orphan_conditions | _row_violation_conditions(rows, rules, fields)
    )
    validated_df = flagged_df.select(
        *rows.columns, F.nullif(violation_names, F.lit("")).alias("broken_rules")
    )
    return validated_df.drop(*map(_orphan_flag_name, rules))


def validate(
    rows: DataFrame,
    rules: Sequence[Rule],
    parents: ParentLookup,
    fields: Sequence[Field] = (),
) -> Tally:
    """Count the rows that violate each rule and column constraint, in one pass plus one per primary key."""
    row_conditions = _row_violation_conditions(rows, rules, fields)
    foreign_keys = [rule for rule in rules if isinstance(rule, ForeignKey)]
    fk_columns = {column for rule in foreign_keys for column in rule.columns}
    projected_df = rows.select(
        *sorted(fk_columns), _names(row_conditions).alias("faults")
    )
    # Pre-aggregating reduces a hot key to a few rows before the parent join. Key combinations rarely repeat, so
    # with multiple key columns it would only add a shuffle, and hot keys are salted instead.
    if len(fk_columns) < 2:
        counts_df = projected_df.groupBy(projected_df.columns).count()
        hot_keys = {}
    else:
        counts_df = projected_df.withColumn("count", F.lit(1))
        hot_keys = {
            rule.name: detect_hot_keys(rows, rule.columns[0], parents(rule.parent))
            for rule in foreign_keys
        }
    flagged_df, conditions = _join_parent_keys(counts_df, rules, parents, hot_keys)
    conditions |= {
        name: F.find_in_set(F.lit(name), "faults") > 0 for name in row_conditions
    }
    is_invalid = reduce(operator.or_, conditions.values(), F.lit(False))
    summary_df = flagged_df.agg(
        total("count"),
        *[total("count", cond) for cond in (is_invalid, *conditions.values())],
    )

    # Count primary key violations in separate queries. A subquery would reuse this query's materialized shuffles,
    # and Spark does not apply skew join optimization to a reused shuffle.
    primary_keys = [rule for rule in rules if isinstance(rule, PrimaryKey)]
    pk_queries = [
        key_violations(rows, pk.columns).agg(total("row_count")) for pk in primary_keys
    ]
    counts, *pk_counts = run_concurrently(
        rows.sparkSession, [df.first for df in (summary_df, *pk_queries)]
    )
    violations = {
        pk.name: count for pk, (count,) in zip(primary_keys, pk_counts)
    } | dict(zip(conditions, counts[2:]))
    return Tally(rows=counts[0], bad_rows=counts[1], violations=violations)


def _row_violation_conditions(
    rows: DataFrame, rules: Sequence[Rule], fields: Sequence[Field]
) -> dict[str, Column]:
    """Return the violation conditions that can be evaluated on a single row, keyed by name."""
    conditions = {
        f"{column}:{problem}": cond
        for (column, problem), cond in _column_problems(rows, fields).items()
    }
    return conditions | {
        rule.name: _violates_check(rule) for rule in rules if isinstance(rule, Check)
    }


def _join_parent_keys(
    rows: DataFrame,
    rules: Sequence[Rule],
    parents: ParentLookup,
    hot_keys: Mapping[str, Column | None],
    origin: DataFrame | None = None,
) -> tuple[DataFrame, dict[str, Column]]:
    """Join ``rows`` to the parent keys, and return the result with an orphan condition per foreign key."""
    conditions = {}
    row_struct = F.struct(*rows.columns)
    for rule in (rule for rule in rules if isinstance(rule, ForeignKey)):
        if _orphan_flag_name(rule) in rows.columns:
            conditions[rule.name] = F.col(_orphan_flag_name(rule))
            continue
        flag = f"_found_{len(conditions)}"
        parent_keys = _parent_keys(rule, parents(rule.parent))
        if origin is not None and set(rule.columns) <= set(origin.columns):
            missing = absent_keys(origin, parent_keys)
            rows = with_presence(
                rows,
                missing,
                flag,
                detect_hot_keys(origin, rule.columns[0], missing),
                row_struct,
            )
            conditions[rule.name] = F.col(flag)
        else:
            rows = with_presence(
                rows, parent_keys, flag, hot_keys.get(rule.name), row_struct
            )
            conditions[rule.name] = _all_not_null(rule.columns) & ~F.col(flag)
    return rows, conditions


def _orphan_flag_name(rule: Rule) -> str:
    return f"_orphan_{rule.name.encode().hex()}"


def _names(conditions: Mapping[str, Column]) -> Column:
    return F.concat_ws(",", *[F.when(cond, name) for name, cond in conditions.items()])


def _column_problems(
    rows: DataFrame, fields: Sequence[Field]
) -> dict[tuple[str, str], Column]:
    input_types = dict(rows.dtypes)
    conditions = {}
    for field in (field for field in fields if field.name in input_types):
        value = F.col(field.name)
        if field.required:
            conditions[field.name, "null"] = value.isNull()
        if input_types[field.name] != field.data_type:
            conditions[field.name, "overflow"] = (
                value.isNotNull() & value.try_cast(field.data_type).isNull()
            )
        if field.max_length:
            conditions[field.name, "too_long"] = (
                F.length(F.rtrim(value)) > field.max_length
            )
    return conditions


def _explode_violations(
    rows: DataFrame,
    label_columns: Sequence[str],
    conditions: Mapping[tuple[str, ...], Column],
) -> DataFrame:
    labels = [
        F.when(
            cond,
            F.struct(
                *[F.lit(value).alias(name) for name, value in zip(label_columns, label)]
            ),
        )
        for label, cond in conditions.items()
    ]
    invalid_df = rows.filter(reduce(operator.or_, conditions.values()))
    return invalid_df.select("*", F.inline(F.array(*labels))).filter(
        F.col(label_columns[0]).isNotNull()
    )


def _violates_check(check: Check) -> Column:
    return ~F.expr(check.condition)


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, [F.col(column).isNotNull() for column in columns])


def _parent_keys(rule: ForeignKey, parent_df: DataFrame) -> DataFrame:
    return parent_df.select(*(rule.parent_columns or rule.columns)).toDF(*rule.columns)
