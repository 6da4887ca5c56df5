"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwise import schemas
from shelfwise.runtime import create_scratch_folder

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    schemas.VECTOR: pa.list_(pa.float64()),
    schemas.RECS: pa.list_(
        pa.struct({"product_id": pa.int64(), "score": pa.float64()})
    ),
}

EDGES = schemas.Table(
    "edges", product_id="bigint", similar_id="bigint", similarity="double"
)


class Stopped(Exception):
    """Raised to simulate a crash."""


def stop(*args, **kwargs):
    raise Stopped


def make_arrow_table(table, rows):
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
            for index, (name, data_type) in enumerate(table.columns.items())
        }
    )


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_lines_df(spark, lines):
    return make_df(spark, schemas.RATING_LINES, enumerate(lines, start=1))


def write_tables(data_dir, tables):
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), Path(data_dir) / f"{table.name}.parquet"
        )
    return str(data_dir)


def rows_of(df):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_make_sort_key)


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a float tolerance for summation order."""
    actual = sorted(map(_make_sort_key, actual))
    expected = sorted(map(_make_sort_key, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _make_sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return ("nested", tuple(map(_make_sort_key, value)))
    if value is None:
        return ("null",)
    return ("nan",) if value != value else ("value", value)


def _is_close(left, right):
    if isinstance(left, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_scratch_dirs(spark):
    """Return the directories of all intermediate tables that the session has not cleaned up."""
    return set(Path(urlparse(create_scratch_folder(spark)).path).parent.glob("*/rows"))
