"""Helpers for writing small test tables and comparing query results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickertalk.sources import tables
from tickertalk.sources.tables import Table

ALL_TABLES = (
    tables.RAW_POSTS,
    tables.SUBMISSIONS,
    tables.WIRE_LINES,
    tables.WIRE_CHUNKS,
    tables.STORED_METRICS,
    tables.SENTIMENT_LABELS,
    tables.WATCH_TERMS,
    tables.STOP_WORDS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts that may omit columns."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_table(table: Table, path: str | Path, rows: Iterable[dict | Sequence]) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table.schema, rows), path)
    return str(path)


def write_dataset(data_dir: Path, rows_by_table: dict[Table, list]) -> str:
    """Write all tables to a data directory, leaving unspecified tables empty."""
    for table in ALL_TABLES:
        write_table(table, table.path(str(data_dir)), rows_by_table.get(table, []))
    return str(data_dir)


def read_rows(table: Table, data_dir: str) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def to_utc_datetime(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc)


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.register(table.name, pq.read_table(table.path(data_dir)))
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(_to_naive_utc(value) for value in row) for row in zip(*columns)]


def _to_naive_utc(value: object) -> object:
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(timezone.utc).replace(tzinfo=None) if is_tz_aware else value


def assert_same_rows(
    result_df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats within an absolute tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)] + [row])

    def is_close(a: object, b: object) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return both_floats and (
            abs(a - b) <= tolerance or math.isnan(a) and math.isnan(b)
        )

    actual = sorted(collect_rows(result_df), key=sort_key)
    expected = sorted(
        (tuple(map(_to_naive_utc, row)) for row in expected), key=sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            tuple(
                b if is_close(a, b) else a
                for a, b in zip(actual_row, expected_row, strict=True)
            )
            == expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names and rows match the SQL result and return the row count."""
    columns, expected = run_sql(statement, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    return len(expected)
