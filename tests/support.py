"""Shared test helpers for building raw tables, querying DuckDB views, and comparing rows."""

import datetime
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from urllib.parse import urlencode

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import RAW_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def make_timestamp(hours: float) -> datetime.datetime:
    return datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=hours)


def make_date(day: int) -> datetime.date:
    return datetime.date(2025, 1, day)


def create_arrow_table(
    schema: Mapping[str, str], rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    schema = dict(column.split() for column in schema_ddl.split(","))
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(RAW_TABLES[table_name], rows))


def write_raw_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all raw tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_raw_records(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_search_response(
    title_ids: Iterable[str], cursor: str | None = "next", more: bool | None = True
) -> str:
    """Return a mock JSON search response containing the given title IDs."""
    edges = [{"node": {"id": title_id}} for title_id in title_ids]
    page_info = {"endCursor": cursor, "hasNextPage": more}
    return json.dumps({"data": {"search": {"edges": edges, "pageInfo": page_info}}})


def request_url(after_cursor: str | None) -> str:
    """Return a mock request URL for the page after the given cursor."""
    return "https://api.example/?" + urlencode(
        {"variables": json.dumps({"after": after_cursor})}
    )


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in `folder` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows are equal, ignoring row order and small floating-point differences."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, folder: str, query: str) -> None:
    expected_columns, expected_rows = run_sql(folder, query)
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
