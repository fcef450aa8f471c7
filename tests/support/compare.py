"""Helpers for comparing job output with the results of reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.schemas import TABLE_SCHEMAS
from lanewise.sql_definitions import load_definition


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                pattern = path / "**" / "*.parquet" if path.is_dir() else path
                connection.read_parquet(
                    str(pattern), hive_partitioning=False
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pd.DataFrame:
    """Run the SQL definition ``name`` and return the result as a pandas DataFrame."""
    return run_sql(data_dir, load_definition(name)).to_pandas()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows with timestamps as microseconds, in an order robust to floating-point error."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    column_order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )

    def sort_key(row: tuple) -> list[tuple]:
        values = (row[i] for i in column_order)
        return [(v is None, round(v, 7) if isinstance(v, float) else v) for v in values]

    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows (with duplicates), in any row order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that ``df`` matches the result of the SQL definition ``name``."""
    assert_same_rows(df.toArrow(), run_sql(data_dir, load_definition(name)))


def assert_near_quantile(
    actual: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    """Assert that ``actual`` is in ``values`` and ranks within ``rank_error`` of ``quantile``."""
    assert (values == actual).any()
    assert (values < actual).sum() <= (quantile + rank_error) * len(values)
    assert (values <= actual).sum() >= (quantile - rank_error) * len(values) - 1
