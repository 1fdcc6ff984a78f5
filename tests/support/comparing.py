"""Helpers for order-independent DataFrame comparison, including against DuckDB query results."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def group_rows_by_key(
    df: DataFrame, key_col: str, order_col: str
) -> dict[object, list]:
    """Collect the rows grouped by ``key_col``, with each group sorted by ``order_col``."""
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row[order_col]):
        groups[row[key_col]].append(row)
    return dict(groups)


def _normalize_for_comparison(
    table: pa.Table,
) -> tuple[list[tuple], list[float | None]]:
    """Sort the rows and split them into exactly comparable values and floating-point values."""
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]

    def get_exact_values(row: dict) -> tuple:
        values = (value for name, value in row.items() if name not in float_cols)
        return tuple(v.timestamp() if isinstance(v, datetime) else v for v in values)

    rows = sorted(table.to_pylist(), key=lambda row: repr(get_exact_values(row)))
    return list(map(get_exact_values, rows)), [
        row[name] for row in rows for name in float_cols
    ]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of running ``sql`` in DuckDB over ``data_dir``."""
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    actual_exact, actual_floats = _normalize_for_comparison(df.toArrow())
    expected_exact, expected_floats = _normalize_for_comparison(expected)
    assert actual_exact == expected_exact
    assert actual_floats == pytest.approx(expected_floats, abs=1.5e-6)
