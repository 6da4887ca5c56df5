"""Publish tables atomically, so that an interrupted job never exposes partial data to readers.

A job writes its tables to a new numbered folder and commits by adding a metadata file. Readers use
the highest committed version, so all tables of a version become visible together or not at all::

    <location>/v00000007/<table>/part-*.parquet
    <location>/v00000007/_published.json
    <location>/_newest                       version hint that avoids listing all folders

Earlier versions stay readable. If two jobs publish to the same location concurrently, one fails.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from shelfwise.runtime import run_concurrently
from shelfwise.schemas import Table
from shelfwise.sources.files import Location, ManagedFolder
from shelfwise.sources.keyed import page_options
from shelfwise.sources.tables import read_table

_METADATA_FILE = "_published.json"
_VERSION_HINT_FILE = "_newest"
_VERSION_FOLDER_PATTERN = re.compile(r"v\d{8,}")


class ConcurrentPublicationError(RuntimeError):
    """Another job published to the same location concurrently, so this write was not committed."""

    def __init__(self, location: str) -> None:
        super().__init__(f"another job has begun to publish at {location}")


@dataclass(frozen=True)
class Version:
    """A set of tables published together, with their lineage metadata in ``note``."""

    number: int
    folder: Location
    note: dict[str, Any]

    def is_noted(self, **entries: Any) -> bool:
        """Return whether the metadata contains all the given entries."""
        normalized = json.loads(json.dumps(entries))
        return all(self.note.get(key) == value for key, value in normalized.items())

    def path(self, table: Table) -> str:
        return (self.folder / table.name).path

    def read(self, table: Table) -> DataFrame:
        """Read the table, including rows of earlier versions listed in ``borrowed`` metadata."""
        spark = self.folder.spark
        df = read_table(spark, self.path(table), table)
        versions = VersionedFolder(spark, self.folder.path.rpartition("/")[0])
        for number, condition in self.note.get("borrowed", {}).get(table.name, []):
            df = df.union(versions.read(table, [number]).filter(condition))
        return df

    def write(
        self, table: Table, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        writer = table.conform(df).write.options(**page_options(table.lookup_key))
        writer.parquet(self.path(table), partitionBy=list(partition_by))

    def write_all(self, tables: dict[Table, DataFrame]) -> None:
        run_concurrently(
            self.folder.spark, *(partial(self.write, *item) for item in tables.items())
        )


class VersionedFolder:
    """Reads and publishes the versions at one location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._root = Location(spark, location)

    def published(self) -> Iterator[Version]:
        """Yield committed versions, newest first."""
        for number in self._numbers():
            metadata_file = self.folder(number) / _METADATA_FILE
            if metadata_file.exists():
                yield Version(
                    number, self.folder(number), json.loads(metadata_file.read_text())
                )

    def latest(self) -> Version | None:
        return next(self.published(), None)

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"nothing has been published at {self._root.path}")
        return version

    def finished(self, run_id: str | None, **note: Any) -> Version | None:
        """Return the latest version if its run ID and metadata match, so a restart can skip it."""
        version = None if run_id is None else self.latest()
        return version if version and version.is_noted(run_id=run_id, **note) else None

    @contextmanager
    def publish(self, **note: Any) -> Iterator[Version]:
        """Open a new version for writing and commit it if the block exits without error."""
        number = next(self._numbers(), 0) + 1
        version = Version(number, ManagedFolder(self._root, _folder_name(number)), note)
        yield version
        if self.folder(number + 1).exists():
            raise ConcurrentPublicationError(self._root.path)
        (version.folder / _METADATA_FILE).write_text(json.dumps(version.note, indent=2))
        (self._root / _VERSION_HINT_FILE).overwrite_text(_folder_name(number))

    def read(self, table: Table, numbers: Sequence[int]) -> DataFrame:
        """Read ``table`` from one or more versions in a single scan."""
        paths = [(self.folder(number) / table.name).path for number in numbers]
        return read_table(self._root.spark, paths, table)

    def folder(self, number: int) -> Location:
        return self._root / _folder_name(number)

    def _numbers(self) -> Iterator[int]:
        """Yield all version numbers, descending. Those at or above the hint need no listing."""
        hint = self._hint()
        if hint:
            latest = hint
            while self.folder(latest + 1).exists():
                latest += 1
            yield from range(latest, hint - 1, -1)
        listed = (
            int(name[1:])
            for name in self._root.names()
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        )
        yield from sorted((n for n in listed if not hint or n < hint), reverse=True)

    def _hint(self) -> int | None:
        """Return a recent version number, or None if the hint is missing or being rewritten."""
        try:
            name = (self._root / _VERSION_HINT_FILE).read_text()
        except Py4JJavaError:
            return None
        return int(name[1:]) if _VERSION_FOLDER_PATTERN.fullmatch(name) else None


def overwrite_table(
    df: DataFrame,
    location: str,
    table: Table,
    partition_by: Sequence[str] = (),
    **note: Any,
) -> Version:
    """Overwrite the single table at ``location`` by publishing a new version."""
    with VersionedFolder(df.sparkSession, location).publish(**note) as version:
        version.write(table, df, partition_by)
    return version


def _folder_name(number: int) -> str:
    return f"v{number:08d}"
