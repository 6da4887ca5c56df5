"""Appends and upserts on plain Parquet, with cost proportional to the change, not the table size.

Each change is published as a new version whose metadata lists the versions (layers) that make up
the table. Reads union the layers and deduplicate by key (merge-on-read).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.operators.ranking import first_per_key
from shelfwise.schemas import Table
from shelfwise.sources import keyed
from shelfwise.sources.files import ManagedFolder
from shelfwise.sources.versions import ConcurrentPublicationError, VersionedFolder

KeyFilter = Callable[[DataFrame], DataFrame]

_LARGE_LAYER_BYTES = 4 << 30


class _Layer(NamedTuple):
    version: int
    size: int
    buckets: int = 1


class _State(NamedTuple):
    layers: list[_Layer]
    batch: str | None


class LayeredTable:
    """A table that supports upserts on ``keys``, or is append-only if it has no keys.

    The last write wins, unless the SQL sort order ``newest_first`` overrides it. When the layer
    count exceeds ``max_layers``, small recent layers are compacted. Superseded layers written by
    this instance are retained for ``retain_seconds`` so that active readers can finish.

    Writes use optimistic concurrency: a write fails if another writer has changed the table since
    its state was read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: Table,
        keys: Sequence[str] = (),
        newest_first: Sequence[str] = (),
        max_layers: int = 24,
        retain_seconds: float = 3600,
    ) -> None:
        self._spark = spark
        self._location = location
        self._versions = VersionedFolder(spark, location)
        self._table = table
        self._stored = Table(table.name, **table.columns, layer="bigint")
        self._keys = list(keys)
        self._lookup_key = table.lookup_key or next(iter(keys), None)
        self._newest_first = list(newest_first)
        self._max_layers = max_layers
        self._retain_seconds = retain_seconds
        self._own_layers: dict[int, ManagedFolder] = {}
        self._retired: list[tuple[float, ManagedFolder]] = []
        self._divided_scans: dict[_Layer, DataFrame] = {}

    def read(self, only: KeyFilter = keyed.all_rows) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``only`` filters by key before the layers are merged, so that no other rows are read.
        """
        return self._merged(self._state().layers, only)

    def has_taken(self, batch: str) -> bool:
        """Return whether ``batch`` is the most recently committed batch label."""
        return self._state().batch == batch

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist yet."""
        if not (state := self._state()).layers:
            self._publish(df, state, [], None, sized_like=df)

    def replace(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the table with ``df``, which must not be derived from this table."""
        self._publish(df, self._state(), [], batch, sized_like=df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        state = self._state()
        df = self._merged(state.layers)
        self._publish(transform(df), state, [], None, sized_like=df)

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert ``df`` (one row per key). Replaying the last committed ``batch`` is a no-op."""
        state = self._state()
        if batch is not None and batch == state.batch:
            return
        state = self._publish(df, state, state.layers, batch)
        if count := self._layers_to_merge(state.layers):
            compacted_df = self._merged(state.layers[-count:])
            self._publish(
                compacted_df,
                state,
                state.layers[:-count],
                batch,
                sized_like=compacted_df,
            )

    def _state(self) -> _State:
        latest = self._versions.latest()
        if latest is None:
            return _State([], None)
        return _State(
            [_Layer(**layer) for layer in latest.note["layers"]], latest.note["batch"]
        )

    def _merged(
        self, layers: list[_Layer], only: KeyFilter = keyed.all_rows
    ) -> DataFrame:
        if not layers:
            return self._table.of(self._spark, [])
        # Layers are immutable, so reuse bucketed scans to avoid listing their many folders again.
        cached_scans = self._divided_scans
        self._divided_scans = bucketed_scans = {
            layer: cached_scans[layer] if layer in cached_scans else self._scan([layer])
            for layer in layers
            if layer.buckets > 1
        }
        unbucketed = [layer for layer in layers if layer.buckets == 1]
        scans = [
            *bucketed_scans.values(),
            *([self._scan(unbucketed)] if unbucketed else []),
        ]
        df = reduce(DataFrame.unionByName, map(only, scans))
        if self._keys and len(layers) > 1:
            df = first_per_key(
                df, self._keys, ", ".join([*self._newest_first, "layer DESC"])
            )
        return df.drop("layer")

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        paths = [
            (self._versions.folder(layer.version) / self._table.name).path
            for layer in layers
        ]
        schema = StructType.fromDDL(self._stored.ddl)
        return keyed.read_keyed(self._spark, paths, schema, layers[0].buckets)

    def _publish(
        self,
        df: DataFrame,
        expected_state: _State,
        base_layers: list[_Layer],
        batch: str | None,
        sized_like: DataFrame | None = None,
    ) -> _State:
        """Commit a layer. If it may be large, pass ``sized_like`` to set its lookup bucket count."""
        is_bucketed = sized_like is not None and self._table.lookup_key is not None
        buckets = keyed.bucket_count(sized_like.count()) if is_bucketed else 1
        with self._versions.publish(
            table=self._table.name,
            columns=self._table.columns,
            keys=self._keys,
            newest_first=self._newest_first,
            batch=batch or expected_state.batch,
        ) as version:
            df = self._stored.conform(df.selectExpr("*", f"{version.number} AS layer"))
            if self._lookup_key is None:
                version.write(self._stored, df)
            else:
                keyed.write_keyed(
                    df, version.path(self._stored), self._lookup_key, buckets
                )
            if self._state() != expected_state:
                raise ConcurrentPublicationError(self._location)
            layers = [
                *base_layers,
                _Layer(version.number, version.folder.size(), buckets),
            ]
            version.note["layers"] = [layer._asdict() for layer in layers]
        self._own_layers[version.number] = version.folder
        self._retire_all_but({layer.version for layer in layers})
        return _State(layers, version.note["batch"])

    def _layers_to_merge(self, layers: list[_Layer]) -> int:
        """Return how many of the newest layers to compact.

        An older layer is included once the newer layers total at least half its size. For
        append-only tables, compaction only reduces the file count, so large layers are excluded.
        """
        sizes = [layer.size for layer in reversed(layers)]
        if not self._keys:
            sizes = list(takewhile(lambda size: size < _LARGE_LAYER_BYTES, sizes))
        if len(sizes) <= self._max_layers:
            return 0
        count = 2
        while count < len(sizes) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return count

    def _retire_all_but(self, active_versions: set[int]) -> None:
        now = time.monotonic()
        for number in self._own_layers.keys() - active_versions:
            self._retired.append(
                (now + self._retain_seconds, self._own_layers.pop(number))
            )
        while self._retired and self._retired[0][0] <= now:
            self._retired.pop(0)[1].remove()
