"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal as multisets, comparing doubles with a tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (actual_df.collect(), expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _rows_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and wanted: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB SQL and return the rows as tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the SQL result."""
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(actual_df, _to_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sort_key(value: object) -> tuple:
    """Make nulls, lists and rows sortable. Ignore doubles, as they are compared approximately."""
    if value is None or isinstance(value, float):
        return (0,)
    return (
        1,
        (
            [_sort_key(item) for item in value]
            if isinstance(value, list | tuple)
            else value
        ),
    )


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        _values_match(*pair) for pair in zip(actual, expected, strict=True)
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
