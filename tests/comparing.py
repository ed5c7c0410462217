"""Helpers for comparing results as multisets of rows, ignoring order."""

from collections import Counter
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame

from tenderspark import schemas


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(statement: str, folder: str) -> list[dict]:
    """Run a SQL statement in DuckDB against the tables in ``folder`` and return the rows."""
    with duckdb.connect() as connection:
        for table in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def _normalize_value(value):
    """Make a value hashable. Floats are rounded to 12 significant digits because sums are order-dependent."""
    if isinstance(value, Mapping):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same_rows(
    actual: Iterable[Mapping],
    expected: Iterable[Mapping],
    open_columns: Iterable[str] = (),
) -> None:
    """Assert that both inputs are equal as multisets of rows, ignoring ``open_columns`` in ``actual``."""
    actual_counts = Counter(
        _normalize_value({key: row[key] for key in row if key not in open_columns})
        for row in actual
    )
    expected_counts = Counter(map(_normalize_value, expected))
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus rows {unexpected[:2]}, {len(missing)} lacking rows {missing[:2]}"
        )
