"""A stored table that enforces its rules and persists their state.

A disabled rule is not enforced on new rows. A rule is trusted only while every stored row is known to satisfy it,
so disabling a rule marks it untrusted until it is successfully revalidated. Trust is tracked by rule definition,
not by name: a new or modified rule is untrusted until all rows have passed it.
"""

import logging
import operator
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import matching
from orderloom.quality.rules import (
    ForeignKey,
    PrimaryKey,
    Rule,
    TableSpec,
    rule_to_dict,
    rule_from_dict,
)
from orderloom.quality.violations import (
    ParentLookup,
    RuleViolationError,
    Tally,
    orphans,
    validate,
    with_broken_rules,
)
from orderloom.sources.layout import cluster_by_layout
from orderloom.sources.literals import create_literal_df
from orderloom.sources.tables import StagedWrite, StoredTable

log = logging.getLogger(__name__)

_STATUS_COLUMNS = (
    "table_name string, rule_name string, rule_kind string, violations bigint, "
    "is_disabled boolean, is_not_trusted boolean"
)
_OUTCOME_COLUMNS = "rule_name string, table_name string, row_count bigint, violations bigint, outcome string, is_enforced boolean"


@dataclass(frozen=True)
class _ValidationResult:
    """Cached validation result for a set of immutable table folders, given these rules and parent tables."""

    folders: frozenset[str]
    rules: Sequence[Rule]
    parents: Sequence[DataFrame]
    tally: Tally


@dataclass(frozen=True)
class GovernedTable:
    """A table defined by ``declared`` and persisted in ``stored``, with foreign keys resolved via ``parents``."""

    declared: TableSpec
    stored: StoredTable
    parents: ParentLookup
    _findings: list[_ValidationResult] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    @property
    def spec(self) -> TableSpec:
        """The declared spec, plus any rules later added to the stored table."""
        return self.declared.with_rules(self._noted_rules("added"))

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.stored.read()

    def load_notes(self, unproven: Collection[str] = ()) -> dict[str, Any]:
        """Build the metadata to publish with a load whose rows passed all rules except those in ``unproven``."""
        spec = self.spec
        return {
            "declaration": self.declared.declaration(),
            "added": self.stored.notes().get("added", []),
            "disabled": sorted(unproven),
            "proven": [
                rule_to_dict(rule) for rule in spec.rules if rule.name not in unproven
            ],
        }

    def create(self) -> None:
        """Create an empty table with all rules enabled and trusted."""
        self.stored.create(self.declared.schema(), **self.load_notes())

    def bulk_load(self, rows: DataFrame, loaded_at: datetime | None = None) -> None:
        """Overwrite the table without validation, leaving every rule disabled."""
        rows = self.declared.conform(self.declared.complete(rows, loaded_at))
        self.stored.replace(rows, **self.load_notes(unproven=self.spec.rule_names))

    def append(self, rows: DataFrame, loaded_at: datetime | None = None) -> None:
        """Append all rows, or raise without writing if any violates an enabled rule or a column constraint.

        Columns are matched by name, and omitted ones take their defaults.
        """
        rows = self.declared.complete(rows, loaded_at)
        disabled = self.disabled_rules()
        enabled = [rule for rule in self.spec.rules if rule.name not in disabled]
        violations = validate(rows, enabled, self.parents, self.spec.fields).broken
        for key in (rule for rule in enabled if isinstance(rule, PrimaryKey)):
            if conflict_count := matching(self.read(), rows, key.columns).count():
                violations[key.name] = violations.get(key.name, 0) + conflict_count
        if violations:
            raise RuleViolationError(f"The append to {self.spec.name}", violations)
        # Rules missing from this spec were not checked against the new rows, so they are no longer trusted.
        trusted = [
            rule_to_dict(rule)
            for rule in self._noted_rules("proven")
            if rule in enabled
        ]
        self.stored.append(self.declared.conform(rows), proven=trusted)

    def delete(self, condition: Column) -> None:
        """Delete the rows where ``condition`` is true, without checking for references from other tables."""
        delete_rows(self.stored, condition)

    def recluster(self, layout: Sequence[str], files: int | None = None) -> None:
        """Rewrite the files clustered by the ``layout`` columns to speed up queries that filter on them."""
        key_columns = [
            column for rule in self.spec.rules_of(PrimaryKey) for column in rule.columns
        ]
        self.stored.replace(
            cluster_by_layout(self.read(), layout, key_columns, files),
            **self.stored.notes(),
        )

    def orphans(self, name: str) -> DataFrame:
        """Return the stored rows that violate the named foreign key."""
        rule = self.spec.rule(name)
        return orphans(self.read(), rule, self.parents(rule.parent))

    def delete_violations(self, *names: str) -> Tally:
        """Delete rows that violate the named checks or foreign keys, and return the post-delete validation result."""
        rules = [self.spec.rule(name) for name in names]

        def flag_violations(rows: DataFrame) -> DataFrame:
            return with_broken_rules(rows, rules, self.parents).withColumn(
                "_doomed", F.isnotnull("broken_rules")
            )

        valid_folders = {
            folder
            for cached in self._known(rules)
            if not cached.tally.broken
            for folder in cached.folders
        }
        staged = self.stored.stage_without(flag_violations, "_doomed", valid_folders)
        tally = self._validate_folders(staged, rules)
        if tally.broken:
            raise RuleViolationError(f"What is left of {self.spec.name}", tally.broken)
        self.stored.publish(staged, **self.stored.notes())
        return tally

    def disabled_rules(self) -> set[str]:
        """Return the names of the rules that are not enforced on append."""
        return set(self.stored.notes().get("disabled", ()))

    def untrusted_rules(self) -> set[str]:
        """Return the names of the rules that stored rows may violate."""
        trusted = self._noted_rules("proven")
        return {rule.name for rule in self.spec.rules if rule not in trusted}

    def add_rules(self, *rules: Rule) -> DataFrame:
        """Validate rules on all stored rows, then persist and enforce those that pass, replacing any of the same name.

        Each rule is evaluated independently. Returns its ``outcome``: ``added``, ``refused``, or ``exists`` if the
        table already has an identical rule. The last two leave the table unchanged.
        """
        existing = self.spec.rules
        tally = validate(self.read(), rules, self.parents)
        accepted = [
            rule
            for rule in rules
            if rule not in existing and not tally.violations[rule.name]
        ]
        if names := {rule.name for rule in accepted}:
            previous_rules = {
                key: self._noted_rules(key) for key in ("added", "proven")
            }
            metadata = {
                key: [
                    rule_to_dict(rule)
                    for rule in (
                        *(old for old in old_rules if old.name not in names),
                        *accepted,
                    )
                ]
                for key, old_rules in previous_rules.items()
            }
            self.stored.annotate(
                **metadata, disabled=sorted(self.disabled_rules() - names)
            )
        current = self.spec.rules
        disabled = self.disabled_rules()
        outcomes = [
            (
                rule.name,
                self.declared.name,
                tally.rows,
                tally.violations[rule.name],
                (
                    "exists"
                    if rule in existing
                    else "added" if rule in accepted else "refused"
                ),
                rule in current and rule.name not in disabled,
            )
            for rule in rules
        ]
        return create_literal_df(self.stored.spark, outcomes, _OUTCOME_COLUMNS)

    def disable(self, *names: str) -> None:
        """Stop enforcing the named rules and mark them untrusted."""
        rule_names = {self.spec.rule(name).name for name in names}
        self._record(
            self.disabled_rules() | rule_names, self.untrusted_rules() | rule_names
        )

    def enable(self, *names: str) -> None:
        """Enforce the named rules on new rows, without validating stored rows or marking the rules trusted."""
        self._record(
            self.disabled_rules() - {self.spec.rule(name).name for name in names},
            self.untrusted_rules(),
        )

    def check(self, *names: str) -> Tally:
        """Validate all rows against the named rules (default: all). Rule state is ignored and left unchanged."""
        spec = self.spec
        rules = [spec.rule(name) for name in names or spec.rule_names]
        if self.stored.has_upserts() or any(
            isinstance(rule, PrimaryKey) for rule in rules
        ):
            return validate(self.read(), rules, self.parents)
        return self._validate_folders(
            StagedWrite(tuple(self.stored.folders()), self.stored.schema()), rules
        )

    def revalidate(self, *names: str) -> Tally:
        """Validate all rows against the named rules (default: all), and mark passing rules enabled and trusted.

        A failing rule is reported in the result and keeps its state.
        """
        tally = self.check(*names)
        for name, count in tally.broken.items():
            log.warning(
                "%s.%s keeps its state: %d rows break it.", self.spec.name, name, count
            )
        if passed := set(tally.violations) - set(tally.broken):
            self._record(
                self.disabled_rules() - passed, self.untrusted_rules() - passed
            )
        return tally

    def status(self, tally: Tally | None = None) -> DataFrame:
        """Return each rule's stored state and violation count, running a validation if ``tally`` is not given."""
        violations = (tally or self.check()).violations
        spec = self.spec
        disabled = self.disabled_rules()
        untrusted = self.untrusted_rules()
        states = [
            (
                spec.name,
                name,
                spec.rule(name).kind,
                count,
                name in disabled,
                name in untrusted,
            )
            for name, count in violations.items()
        ]
        return create_literal_df(self.stored.spark, states, _STATUS_COLUMNS)

    def _noted_rules(self, metadata_key: str) -> list[Rule]:
        return [
            rule_from_dict(definition)
            for definition in self.stored.notes().get(metadata_key, ())
        ]

    def _record(self, disabled: Iterable[str], untrusted: Collection[str]) -> None:
        trusted = [
            rule_to_dict(rule) for rule in self.spec.rules if rule.name not in untrusted
        ]
        self.stored.annotate(disabled=sorted(disabled), proven=trusted)

    def _validate_folders(self, staged: StagedWrite, rules: Sequence[Rule]) -> Tally:
        """Validate the folders, scanning only uncached ones, since checks and foreign keys are evaluated per row."""
        pending, tallies = set(staged.folders), []
        for cached in self._known(rules):
            if cached.folders <= pending:
                pending -= cached.folders
                tallies.append(cached.tally)
        if pending or not tallies:
            pending_df = self.stored.preview(
                StagedWrite(tuple(sorted(pending)), staged.schema)
            )
            tallies.append(validate(pending_df, rules, self.parents))
            self._findings.append(
                _ValidationResult(
                    frozenset(pending), rules, self._parent_tables(rules), tallies[-1]
                )
            )
        return reduce(operator.add, tallies)

    def _known(self, rules: Sequence[Rule]) -> list[_ValidationResult]:
        """Return cached results for these rules. A reopened parent table may have changed, so it invalidates them."""
        parents = self._parent_tables(rules)
        return [
            res
            for res in self._findings
            if res.rules == rules and all(map(operator.is_, res.parents, parents))
        ]

    def _parent_tables(self, rules: Sequence[Rule]) -> list[DataFrame]:
        return [
            self.parents(rule.parent) for rule in rules if isinstance(rule, ForeignKey)
        ]


def delete_rows(table: StoredTable, condition: Column) -> None:
    """Delete the rows where ``condition`` is true and verify that none remain. Rows where it is null are kept."""
    staged = table.stage_without(
        lambda rows: rows.withColumn("_doomed", condition), "_doomed"
    )
    if not table.preview(staged).filter(condition).isEmpty():
        raise RuntimeError(
            f"Rows still match {condition} after the delete; is it deterministic?"
        )
    table.publish(staged, **table.notes())
