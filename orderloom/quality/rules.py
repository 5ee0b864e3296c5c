"""Declarative specs for a table's columns and rules."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any, ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.clock import resolve_load_time, timestamp

# Sentinel field default that resolves to the row's load timestamp.
LOAD_TIME = "<load time>"


@dataclass(frozen=True)
class Field:
    """A column spec. ``default`` applies when a load omits the column; ``computed`` is SQL over the other columns."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    default: str | int | None = None
    computed: str | None = None


@dataclass(frozen=True)
class PrimaryKey:
    """Primary key constraint: the columns must be non-null and unique in combination."""

    kind: ClassVar[str] = "primary_key"
    name: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """Foreign key constraint: the key must exist in the ``parent`` table, unless one of its columns is null.

    ``parent_columns`` lists the parent's key columns when their names differ. The parent key must be unique.
    """

    kind: ClassVar[str] = "foreign_key"
    name: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class Check:
    """Check constraint: the SQL ``condition`` must not be false. Rows where it evaluates to null pass."""

    kind: ClassVar[str] = "check"
    name: str
    condition: str


Rule = PrimaryKey | ForeignKey | Check


def rule_to_dict(rule: Rule) -> dict[str, Any]:
    """Serialize a rule to a dict."""
    return {"kind": rule.kind, **asdict(rule)}


def rule_from_dict(definition: Mapping[str, Any]) -> Rule:
    """Deserialize a rule from the output of :func:`rule_to_dict`, including after a JSON round trip."""
    rule_types = {
        rule_type.kind: rule_type for rule_type in (PrimaryKey, ForeignKey, Check)
    }
    kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in definition.items()
    }
    return rule_types[kwargs.pop("kind")](**kwargs)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and rules."""

    name: str
    fields: tuple[Field, ...]
    rules: tuple[Rule, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def rule_names(self) -> list[str]:
        """The names of all rules, in order."""
        return [rule.name for rule in self.rules]

    @property
    def computed(self) -> dict[str, Column]:
        """The computed column expressions, keyed by column name."""
        return {
            field.name: F.expr(field.computed)
            for field in self.fields
            if field.computed
        }

    def rule(self, name: str) -> Rule:
        """Look up a rule by name."""
        if name not in self.rule_names:
            raise KeyError(
                f"{self.name} has no rule {name}; its rules are {self.rule_names}."
            )
        return self.rules[self.rule_names.index(name)]

    def rules_of(self, *rule_types: type) -> list[Rule]:
        """Return the rules of the given types."""
        return [rule for rule in self.rules if isinstance(rule, rule_types)]

    def with_rules(self, rules: Sequence[Rule]) -> Self:
        """Return a copy of the spec with ``rules`` added, replacing any existing rules of the same name."""
        return replace(
            self,
            rules=tuple({rule.name: rule for rule in (*self.rules, *rules)}.values()),
        )

    def schema(self) -> StructType:
        """Return the Spark schema of the stored table."""
        return StructType.fromDDL(
            ", ".join(f"{field.name} {field.data_type}" for field in self.fields)
        )

    def declaration(self) -> dict[str, Any]:
        """Serialize the columns and rules to a dict for the table metadata."""
        return {
            "fields": [asdict(field) for field in self.fields],
            "rules": [rule_to_dict(rule) for rule in self.rules],
        }

    def complete(
        self,
        df: DataFrame,
        loaded_at: datetime | None = None,
        extras: Sequence[str] = (),
    ) -> DataFrame:
        """Add defaults for columns missing from ``df`` and evaluate computed columns. Explicit nulls are preserved.

        Columns that are not in the spec raise an error, unless listed in ``extras`` as pass-through columns.
        """
        if unknown := [
            column for column in df.columns if column not in (*self.columns, *extras)
        ]:
            raise ValueError(f"{self.name} has no column {', '.join(unknown)}.")
        omitted = [
            field
            for field in self.fields
            if field.name not in df.columns and not field.computed
        ]
        if missing := [
            field.name for field in omitted if field.required and field.default is None
        ]:
            raise ValueError(
                f"{self.name} needs {', '.join(missing)}, for which there is no default."
            )
        loaded_at = resolve_load_time(loaded_at)
        filled_df = df.withColumns(
            {field.name: _default(field, loaded_at) for field in omitted}
        )
        return filled_df.withColumns(self.computed).select(*self.columns, *extras)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast the spec's columns present in ``df`` to their declared types. Values that overflow become null."""
        present_fields = [field for field in self.fields if field.name in df.columns]
        return df.withColumns(
            {
                field.name: F.col(field.name).try_cast(field.data_type)
                for field in present_fields
            }
        )


def _default(field: Field, loaded_at: datetime) -> Column:
    value = timestamp(loaded_at) if field.default == LOAD_TIME else F.lit(field.default)
    return value.cast(field.data_type)
