"""Helpers for building input rows and collecting results as plain Python values."""

import json
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lanewise.schemas import METRIC_FIELDS, TABLE_SCHEMAS


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_reading(
    time: object = "2024-03-01 08:00:00", **fields: object
) -> dict[str, object]:
    """Build the fields of a valid sensor message, with optional overrides."""
    return {"Timestamp": time, **dict.fromkeys(METRIC_FIELDS.values(), 10), **fields}


def payload(value: object) -> bytes:
    """Serialise a value as UTF-8 JSON."""
    return json.dumps(value, ensure_ascii=False).encode()


def add_file(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Add one Parquet file to a table's directory, filling missing columns with nulls."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    # Write to a temporary file, then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"part-{part_number:03d}.parquet")


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str) -> list:
    """Return the sorted values of a column, which must not contain nulls."""
    return sorted(row[name] for row in collect_rows(df.select(name)))
