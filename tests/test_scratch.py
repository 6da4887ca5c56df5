"""Tests that intermediate tables are retained while in use and cleaned up afterwards."""

import pytest

from shelfwise.runtime import Scratch, materialize, materialized
from tests.support import Stopped, rows_of, list_scratch_dirs


@materialized
def plus_two(rows):
    return materialize(rows.selectExpr("id + 1 AS id")).selectExpr("id + 1 AS id")


def test_nested_steps_retain_only_input_and_result(spark):
    input_df = materialize(spark.range(2))
    initial_dirs = list_scratch_dirs(spark)
    result_df = materialized(lambda: plus_two(plus_two(input_df)))()
    assert len(list_scratch_dirs(spark) - initial_dirs) == 1
    assert rows_of(input_df.union(result_df)) == [(0,), (1,), (4,), (5,)]


def test_failed_step_cleans_up_tables_without_affecting_later_steps(spark):
    @materialized
    def failing_step():
        materialize(spark.range(2))
        raise Stopped

    initial_dirs = list_scratch_dirs(spark)
    with pytest.raises(Stopped):
        failing_step()
    assert list_scratch_dirs(spark) == initial_dirs
    assert rows_of(plus_two(spark.range(1))) == [(2,)]


def test_advance_retains_only_latest_iteration(spark):
    df = spark.range(1)
    initial_dirs = list_scratch_dirs(spark)
    with Scratch() as scratch:
        for _ in range(3):
            df = scratch.advance(df.selectExpr("id + 1 AS id"))
            assert len(list_scratch_dirs(spark) - initial_dirs) == 1
        assert rows_of(df) == [(3,)]
    assert list_scratch_dirs(spark) == initial_dirs
