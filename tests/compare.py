"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_rows(df, *columns):
    """Collect rows as tuples, in the order Spark returns them."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df):
    """Return the physical plan as text. Once ``df`` has run, this includes adaptive query execution changes."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def fetch_duckdb_rows(source_dir, sql):
    """Run a DuckDB query over a directory of source tables and return the rows as tuples."""
    return _to_tuples(_run_sql(source_dir, sql))


def assert_matches_sql(df, sql, source_dir, ordered=False):
    """Assert that columns, types (ignoring decimal precision and scale) and rows match DuckDB; return the row count."""
    actual = df.toArrow()
    expected = _run_sql(source_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    surplus = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not (
        surplus or missing
    ), f"surplus: {list(surplus)[:3]}, missing: {list(missing)[:3]}"
    if ordered:
        assert actual_rows == expected_rows
    return len(actual_rows)


def _run_sql(source_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _get_column_types(table):
    return [
        (field.name, "decimal" if pa.types.is_decimal(field.type) else str(field.type))
        for field in table.schema
    ]


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_rows(table):
    return [
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in _to_tuples(table)
    ]
