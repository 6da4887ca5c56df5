"""Spark runtime utilities for shared scratch storage and parallelism."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.files import Location, ManagedFolder

T = TypeVar("T")

_scratch_scope: ContextVar[Scratch | None] = ContextVar("scratch scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted when the application exits."""
    return _create_managed_scratch_folder(spark).path


def _create_managed_scratch_folder(spark: SparkSession) -> ManagedFolder:
    folder = ManagedFolder(
        Location(spark, _checkpoint_root(spark)), f"shelfwise-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = Location(spark, Path(tempfile.gettempdir()).as_uri())
    folder = ManagedFolder(temp_dir, f"shelfwise-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    The result survives executor loss, has no lineage, and has a known size that Spark uses to
    decide whether to broadcast it. It remains valid until this thread's innermost active
    ``materialized`` function returns or, if there is none, until the application exits.
    """
    return (_scratch_scope.get() or Scratch()).store(rows)


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result, then delete its intermediate tables."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        with Scratch() as scratch:
            token = _scratch_scope.set(scratch)
            try:
                result_df = build(*args, **kwargs)
            finally:
                _scratch_scope.reset(token)
            return materialize(result_df)

    return wrapper


class Scratch(AbstractContextManager):
    """Tracks scratch tables for incremental cleanup. Exiting a ``with`` block deletes them all."""

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []

    def store(self, rows: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Materialize ``rows`` to a scratch table that is readable only until it is freed.

        Any ``extra_dfs`` are appended to the same table sequentially, one query each.
        """
        spark = rows.sparkSession
        folder = _create_managed_scratch_folder(spark)
        self._folders.append(folder)
        for df in (rows, *extra_dfs):
            df.write.parquet(f"{folder.path}/rows", mode="append")
        return spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, then delete all earlier scratch tables."""
        stored_df = self.store(rows)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return stored_df

    def free(self) -> None:
        while self._folders:
            self._folders.pop().remove()

    def __exit__(self, *exc_info) -> None:
        self.free()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete each query's shuffle files as soon as the query finishes.

    Spark otherwise waits for garbage collection, so an iterative job could run out of disk space.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_setting(spark, setting, "true")


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def _task_limit(spark: SparkSession) -> int:
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, *keys: str, max_tasks: int | None = None) -> DataFrame:
    """Hash-partition ``rows`` by ``keys`` before a step with a high per-row cost.

    Adaptive query execution sizes partitions by bytes and would coalesce such input into few tasks.
    The keys are reversed because Spark drops a repartition that matches a preceding ``groupBy``.
    """
    task_limit = _task_limit(rows.sparkSession)
    return rows.repartition(min(task_limit, max_tasks or task_limit), *reversed(keys))


def distribute_blocks(
    rows: DataFrame, block_id_expr: str, block_count: int
) -> DataFrame:
    """Assign numbered blocks to partitions round-robin, adding a ``task`` column.

    Hash-partitioning a small number of blocks would cause skew and leave some partitions empty.
    Grouping the result by ``task`` and block requires no further shuffle.
    """
    num_tasks = min(block_count, _task_limit(rows.sparkSession))
    task_expr = f"CAST(pmod({block_id_expr}, {num_tasks}) AS int) AS task"
    return rows.selectExpr("*", task_expr).repartitionById(num_tasks, "task")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
