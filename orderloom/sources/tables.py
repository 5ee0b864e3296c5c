"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory it is reading from, and a failed overwrite leaves a partial table. Each
write therefore goes to a new directory and is committed by a versioned JSON manifest listing the table's data
directories. Custom metadata (``notes``), such as rule states or load progress, is stored in the same manifest,
so it is always consistent with the data. Files are never deleted, and a table supports one writer at a time.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.ranking import latest_per_key
from orderloom.sources.folders import Folder
from orderloom.sources.order_book import MissingTableError

_TOMBSTONE_COLUMN = "_withdrawn"
_SEQUENCE_COLUMN = "_sequence"

# Per-session mapping of temp view name to table path.
_VIEWS_BY_SESSION: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but not yet committed to a table."""

    folders: tuple[str, ...]
    schema: StructType


class StoredTable:
    """A merge-on-read table under one path. Upserts are compacted once ``max_upserts`` have accumulated."""

    def __init__(self, spark: SparkSession, path: str, max_upserts: int = 32):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._max_upserts = max_upserts
        self._version = 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._newest_version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the current version's custom metadata, or an empty dict if the table does not exist."""
        return self._listing()["notes"] if self.exists() else {}

    def folders(self) -> list[str]:
        """Return the current version's data directories, including upserts."""
        manifest = self._listing()
        return self._paths(manifest["folders"] + manifest["upserts"])

    def schema(self) -> StructType:
        """Return the table schema."""
        return StructType.fromJson(self._listing()["schema"])

    def read(
        self, row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read a snapshot of the table. Later commits do not affect the returned DataFrame.

        ``row_filter`` must test each row independently. It runs before upserts are merged in, to reduce shuffling.
        """
        manifest = self._listing()
        schema = StructType.fromJson(manifest["schema"])
        base_rows = row_filter(self._scan(self._paths(manifest["folders"]), schema))
        if not manifest["upserts"]:
            return base_rows
        changes = self._changes(manifest["upserts"], schema)
        latest = (
            latest_per_key(changes, manifest["key"], [_SEQUENCE_COLUMN])
            if len(manifest["upserts"]) > 1
            else changes
        )
        unchanged = base_rows.join(changes, manifest["key"], "left_anti").select(
            schema.names
        )
        return unchanged.unionByName(
            row_filter(latest.filter(~F.col(_TOMBSTONE_COLUMN)).select(schema.names))
        )

    def create(self, schema: StructType, **notes: Any) -> None:
        """Create an empty table, replacing any existing contents."""
        self.replace(self._scan([], schema), **notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite all rows and custom metadata. ``rows`` may be derived from this same table."""
        self.publish(self.stage(rows), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows, matching columns by name, and merge ``notes`` into the custom metadata."""
        self.publish_more(self.stage(rows), **notes)

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        withdrawn: str | None = None,
        **notes: Any,
    ) -> None:
        """Insert or update rows by ``key_cols``, writing only those rows.

        Keys in ``rows`` must be unique and non-null. ``withdrawn`` names an optional boolean tombstone column
        that marks keys to delete; it is not part of the table schema.
        """
        if withdrawn:
            changes = rows.withColumnRenamed(withdrawn, _TOMBSTONE_COLUMN)
        else:
            changes = rows.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if not self.exists():
            self.replace(
                changes.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN),
                **notes,
            )
            return
        manifest = self._listing_that_fits(changes.drop(_TOMBSTONE_COLUMN).schema)
        if manifest["upserts"] and manifest["key"] != list(key_cols):
            raise ValueError(
                f"{self._folder.path} is keyed by {manifest['key']}, not by {list(key_cols)}."
            )
        upserts = manifest["upserts"] + self._names(self.stage(changes).folders)
        self._save({**manifest, "upserts": upserts, "key": list(key_cols)}, notes)
        if len(upserts) >= self._max_upserts:
            self._merge_upserts()

    def annotate(self, **notes: Any) -> None:
        """Merge ``notes`` into the custom metadata without changing any rows."""
        self._save(self._listing(), notes)

    def compact(self) -> None:
        """Rewrite the current rows into a single directory."""
        self.replace(self.read(), **self.notes())

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Write rows without making them visible to readers."""
        return StagedWrite((self._write(rows),), rows.schema)

    def stage_parts(
        self,
        rows: DataFrame,
        partition_col: str,
        partition_expr: Column,
        values: Sequence[str],
        sort_cols: Sequence[str] = (),
    ) -> list[StagedWrite]:
        """Stage rows partitioned by ``partition_expr`` in one pass, returning a staged write for each of ``values``.

        Each file is sorted by ``sort_cols``. The rows are not shuffled.
        """
        partitioned = rows.withColumn(partition_col, partition_expr)
        if sort_cols:
            partitioned = partitioned.sortWithinPartitions(partition_col, *sort_cols)
        staging_dir = Folder(self.spark, self._write(partitioned, partition_col))
        partition_dirs = [f"{partition_col}={value}" for value in values]
        return [
            StagedWrite(
                (
                    (staging_dir.path_of(partition_dir),)
                    if staging_dir.has(partition_dir)
                    else ()
                ),
                rows.schema,
            )
            for partition_dir in partition_dirs
        ]

    def stage_by_value(
        self, rows: DataFrame, sort_cols: Sequence[str], max_values: int = 64
    ) -> StagedWrite | None:
        """Stage sorted files partitioned by the first of ``sort_cols``, without shuffling the rows.

        Write nothing and return None if that column has more than ``max_values`` distinct values.
        """
        values = [
            value
            for (value,) in rows.select(sort_cols[0]).distinct().take(max_values + 1)
        ]
        if len(values) > max_values:
            return None
        labels = [str(index) for index in range(len(values))]
        cases = [
            F.when(F.col(sort_cols[0]).eqNullSafe(value), label)
            for value, label in zip(values, labels)
        ]
        partitions = (
            self.stage_parts(rows, "part", F.concat_ws("", *cases), labels, sort_cols)
            if values
            else []
        )
        return StagedWrite(
            tuple(path for partition in partitions for path in partition.folders),
            rows.schema,
        )

    def stage_without(
        self,
        add_flag: Callable[[DataFrame], DataFrame],
        flag_col: str,
        skip_paths: Collection[str] = (),
    ) -> StagedWrite:
        """Stage the current rows, excluding those for which ``add_flag`` sets ``flag_col`` to true.

        Only directories with flagged rows are rewritten. ``skip_paths`` are assumed to have none and are not scanned.
        """
        self._fold_upserts()
        paths = self.folders()
        candidate_paths = [path for path in paths if path not in skip_paths]
        rows = self._scan(candidate_paths, self.schema())
        source_dir = (
            F.regexp_extract("_metadata.file_path", r".*/(data-\w{32})/", 1)
            if candidate_paths
            else F.lit(None)
        )
        # Collects at most one row per directory to the driver.
        flagged_dirs = (
            add_flag(rows.withColumn("_origin", source_dir))
            .filter(flag_col)
            .select("_origin")
            .distinct()
            .collect()
        )
        affected_paths = [
            path for path in paths if any(name in path for (name,) in flagged_dirs)
        ]
        retained_rows = (
            add_flag(self._scan(affected_paths, rows.schema))
            .filter(~F.col(flag_col).eqNullSafe(True))
            .select(rows.columns)
        )
        rewritten_paths = self.stage(retained_rows).folders if affected_paths else ()
        return StagedWrite(
            (*(path for path in paths if path not in affected_paths), *rewritten_paths),
            rows.schema,
        )

    def preview(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows, for example to validate them before committing."""
        return self._scan(list(staged.folders), staged.schema)

    def publish(self, staged: StagedWrite, **notes: Any) -> None:
        """Commit staged rows, replacing the table's contents."""
        self._newest_version()
        schema = staged.schema.jsonValue()
        self._save(
            {"schema": schema, "folders": self._names(staged.folders), "upserts": []},
            notes,
        )

    def publish_more(self, staged: StagedWrite, **notes: Any) -> None:
        """Commit staged rows as an append, creating the table if it does not exist."""
        if not self.exists():
            self.publish(staged, **notes)
            return
        # Compact first so that earlier upserts cannot override the appended rows.
        self._fold_upserts()
        manifest = self._listing_that_fits(staged.schema)
        self._save(
            {**manifest, "folders": manifest["folders"] + self._names(staged.folders)},
            notes,
        )

    def has_upserts(self) -> bool:
        """Return whether the table has uncompacted upserts, which may override rows in other directories."""
        return bool(self._listing()["upserts"])

    def show_as(self, view_name: str) -> None:
        """Register the table as a temp view that is refreshed whenever this session commits to it."""
        self.read().createOrReplaceTempView(view_name)
        _VIEWS_BY_SESSION.setdefault(self.spark, {})[
            view_name.lower()
        ] = self._folder.path

    def _fold_upserts(self) -> None:
        if self.has_upserts():
            self.compact()

    def _merge_upserts(self) -> None:
        """Run size-tiered compaction, rewriting the base data only once the upserts are at least as large."""
        manifest = self._listing()
        upserts = manifest["upserts"]
        sizes = [self._folder.size_of(name) for name in upserts]
        if sum(map(self._folder.size_of, manifest["folders"])) <= sum(sizes):
            self.compact()
            return
        merge_start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
        )
        latest = latest_per_key(
            self._changes(upserts[merge_start:], self.schema()),
            manifest["key"],
            [_SEQUENCE_COLUMN],
        )
        merged_dirs = self._names(self.stage(latest.drop(_SEQUENCE_COLUMN)).folders)
        self._save({**manifest, "upserts": upserts[:merge_start] + merged_dirs}, {})

    def _changes(self, upserts: Sequence[str], schema: StructType) -> DataFrame:
        change_schema = StructType(list(schema)).add(_TOMBSTONE_COLUMN, "boolean")
        batches = [
            self._scan([path], change_schema).withColumn(
                _SEQUENCE_COLUMN, F.lit(sequence)
            )
            for sequence, path in enumerate(self._paths(upserts))
        ]
        return reduce(DataFrame.unionByName, batches)

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        path = self._folder.path_of(f"data-{uuid.uuid4().hex}")
        rows.write.parquet(path, partitionBy=partition_by or None, compression="zstd")
        return path

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(columns)
        return self.spark.read.schema(schema).parquet(*paths)

    def _names(self, paths: Sequence[str]) -> list[str]:
        return [posixpath.relpath(path, self._folder.path) for path in paths]

    def _paths(self, names: Sequence[str]) -> list[str]:
        return [self._folder.path_of(name) for name in names]

    def _newest_version(self) -> int:
        # Version numbers are contiguous, so exponential search finds the latest without a directory listing.
        step = 1
        while step:
            if self._folder.has(_get_version_path(self._version + step)):
                self._version += step
                step *= 2
            else:
                step //= 2
        return self._version

    def _listing(self) -> dict[str, Any]:
        if not self.exists():
            raise MissingTableError(f"No table is stored at {self._folder.path}.")
        return json.loads(self._folder.read_text(_get_version_path(self._version)))

    def _listing_that_fits(self, schema: StructType) -> dict[str, Any]:
        manifest = self._listing()
        expected_types = _get_column_types(StructType.fromJson(manifest["schema"]))
        actual_types = _get_column_types(schema)
        if expected_types != actual_types:
            raise ValueError(
                f"{self._folder.path} has the columns {expected_types}, but the rows have {actual_types}."
            )
        return manifest

    def _save(self, manifest: Mapping[str, Any], notes: Mapping[str, Any]) -> None:
        manifest_json = json.dumps(
            {**manifest, "notes": {**manifest.get("notes", {}), **notes}}
        )
        self._folder.create_text(_get_version_path(self._version + 1), manifest_json)
        self._version += 1
        for view_name, path in list(_VIEWS_BY_SESSION.get(self.spark, {}).items()):
            if path == self._folder.path:
                self.show_as(view_name)


def _get_version_path(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
