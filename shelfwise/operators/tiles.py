"""Blockwise comparison of two sets of vectors without materializing their cross join.

Queries and targets are hash-partitioned into blocks of bounded size. A tile pairs one query block
with one target block and is scored by matrix multiplication within a task. Only the reduced result
(a top-k, the pairs above a threshold, a histogram) is emitted. Vectors are never broadcast or
collected, so either side can be arbitrarily large.

Input vectors have the columns ``(id, features)``; any additional columns are passed through.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.arrow import release_memory, to_matrix
from shelfwise.runtime import cores, distribute_blocks, run_concurrently, spread

BLOCK_VECTORS = 50_000

_MIN_TILE_PAIRS = 250_000
_EXCLUSIONS_PER_TILE = 2_000_000
_MAX_COPIES_WHILE_READING = 16
_VECTORS_PER_COPY = 2048
_QUERY, _TARGET, _EXCLUDED = range(3)


class VectorBlock:
    """One side of a tile, sorted by id. Its ``features`` are stored only once, in ``matrix``."""

    def __init__(self, rows: pa.Table) -> None:
        sort_indices = pc.sort_indices(rows["id"]).to_numpy()
        self.rows = rows.drop_columns("features").take(sort_indices)
        self.ids = self.rows["id"].to_numpy()
        self.matrix = np.empty((len(rows), len(rows["features"][0])))
        self.lengths = np.empty(len(rows))
        positions = sort_indices.argsort()
        for idx in _split_indices(len(rows), _VECTORS_PER_COPY):
            self.matrix[positions[idx]] = batch = to_matrix(
                rows["features"].slice(idx[0], len(idx))
            )
            self.lengths[positions[idx]] = np.linalg.norm(batch, axis=1)

    def __len__(self) -> int:
        return len(self.ids)


class Tile:
    """A query block and a target block compared in one task: a score matrix's rows and columns.

    The matrix is always computed in patches: submatrices small enough to fit in the CPU cache.
    """

    rows_per_chunk = 192
    columns_per_patch = 1024

    def __init__(
        self, queries: pa.Table, targets: pa.Table, excluded: pa.Table
    ) -> None:
        self.queries = VectorBlock(queries)
        self.targets = VectorBlock(targets)
        excluded_ids = excluded["excluded_ids"]
        query_ids = excluded["id"].take(pc.list_parent_indices(excluded_ids))
        positions = {
            "row": pc.index_in(query_ids, self.queries.rows["id"]),
            "column": pc.index_in(
                pc.list_flatten(excluded_ids), self.targets.rows["id"]
            ),
        }
        matched = pa.table(positions).drop_null().sort_by("row")
        self._excluded = matched["row"].to_numpy(), matched["column"].to_numpy()

    def chunks(self) -> list[np.ndarray]:
        """Split the row indices into contiguous chunks for sequential processing."""
        return _split_indices(len(self.queries), self.rows_per_chunk)

    def patches(
        self, chunk: np.ndarray, width_factor: int = 1
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the sorted row and column indices of each patch needed to score ``chunk``.

        Callers that read each score only once can widen the patches with ``width_factor``.
        """
        for columns in _split_indices(
            len(self.targets), width_factor * self.columns_per_patch
        ):
            yield chunk, columns

    def excluded(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the excluded pairs in ``chunk``."""
        rows, columns = self._excluded
        chunk_slice = slice(*np.searchsorted(rows, [chunk[0], chunk[-1] + 1]))
        return rows[chunk_slice], columns[chunk_slice]


def _split_indices(count: int, chunk_size: int) -> list[np.ndarray]:
    return np.split(np.arange(count), range(chunk_size, count, chunk_size))


Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class TiledVectors:
    """Vectors partitioned by tile."""

    rows: DataFrame
    tile_type: type[Tile] = Tile

    def map(self, func: Callable[[Tile], Iterator[Columns]], schema: str) -> DataFrame:
        """Apply ``func``, which yields columnar batches, to each tile with queries and targets."""
        tile_type = self.tile_type

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if tile := _read_tile(batches, tile_type):
                release_memory()
                yield from map(pa.record_batch, func(tile))
            del tile
            release_memory()

        return self.rows.groupBy("tile", "task").applyInArrow(process_tile, schema)


def _read_tile(batches: Iterator[pa.RecordBatch], tile_type: type[Tile]) -> Tile | None:
    """Build a tile from Arrow batches, or return ``None`` if either side is empty.

    Each batch is released once split by role, and the split rows once the tile is built.
    """
    batches_by_role = {role: [] for role in (_QUERY, _TARGET, _EXCLUDED)}
    for batch in batches:
        for role, role_batches in batches_by_role.items():
            role_batches.append(batch.filter(pc.equal(batch["role"], role)))
    queries, targets, excluded = map(pa.Table.from_batches, batches_by_role.values())
    return (
        tile_type(queries, targets, excluded) if len(queries) and len(targets) else None
    )


def build_cross_tiles(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> TiledVectors:
    """Build tiles that cover every query-target pair exactly once.

    Each ``excluded`` row, ``(query_id, target_id)``, is sent only to the tile containing that pair.
    """
    spark = queries.sparkSession
    query_count, target_count, excluded_count = run_concurrently(
        spark,
        queries.count,
        targets.count,
        lambda: 0 if excluded is None else excluded.count(),
    )
    parallelism = min(cores(spark), query_count * target_count // _MIN_TILE_PAIRS)
    target_blocks = max(1, math.ceil(target_count / block_vectors))
    query_blocks = max(
        1,
        math.ceil(query_count / block_vectors),
        math.ceil(excluded_count / _EXCLUSIONS_PER_TILE / target_blocks),
        parallelism // target_blocks,
    )
    rows = _union_tile_inputs(
        _prepare_for_replication(
            queries, query_blocks, target_blocks, copies=target_blocks
        ),
        _prepare_for_replication(
            targets, query_blocks, target_blocks, copies=query_blocks
        ),
    )
    if excluded is not None:
        rows = rows.unionByName(
            _group_exclusions(excluded, query_blocks, target_blocks)
        )
    tile_expr = f"query_block * {target_blocks} + target_block"
    return _partition_tiles(rows, tile_expr, query_blocks * target_blocks)


def build_self_tiles(
    vectors: DataFrame, block_vectors: int = BLOCK_VECTORS
) -> TiledVectors:
    """Build self-comparison tiles on and above the diagonal only, which halves the work."""
    count = vectors.count()
    parallelism = min(cores(vectors.sparkSession), count * count / 2 / _MIN_TILE_PAIRS)
    num_blocks = max(
        1, math.ceil(count / block_vectors), math.ceil(math.sqrt(2 * parallelism))
    )
    prepared = _prepare_for_replication(
        vectors, num_blocks, num_blocks, copies=num_blocks
    )
    rows = _union_tile_inputs(prepared, prepared).filter("query_block <= target_block")
    tile_expr = "target_block * (target_block + 1) DIV 2 + query_block"
    return _partition_tiles(rows, tile_expr, num_blocks * (num_blocks + 1) // 2)


def build_sharded_tiles(
    queries: DataFrame,
    targets: DataFrame,
    shard_count: int,
    block_vectors: int = BLOCK_VECTORS,
) -> TiledVectors:
    """Build tiles pairing queries and targets by ``shard``. Large shards span multiple tiles."""
    spark = queries.sparkSession

    def count_by_shard(vectors: DataFrame) -> list[int]:
        counts = dict(vectors.groupBy("shard").count().collect())
        return [counts.get(shard, 1) for shard in range(shard_count)]

    def shard_lookup(values: list[int]) -> str:
        return f"array({', '.join(map(str, values))})[shard]"

    query_sizes, target_sizes = run_concurrently(
        spark, lambda: count_by_shard(queries), lambda: count_by_shard(targets)
    )
    queries_per_block = min(block_vectors, math.ceil(sum(query_sizes) / cores(spark)))
    query_blocks = [math.ceil(size / queries_per_block) for size in query_sizes]
    target_blocks = [math.ceil(size / block_vectors) for size in target_sizes]
    *tile_offsets, tile_count = accumulate(
        map(mul, query_blocks, target_blocks), initial=0
    )
    block_counts = (
        f"{shard_lookup(query_blocks)} AS query_blocks",
        f"{shard_lookup(target_blocks)} AS target_blocks",
    )
    rows = _union_tile_inputs(
        queries.selectExpr("*", *block_counts), targets.selectExpr("*", *block_counts)
    )
    tile_expr = f"{shard_lookup(tile_offsets)} + query_block * {shard_lookup(target_blocks)} + target_block"
    return _partition_tiles(rows, tile_expr, tile_count)


def _prepare_for_replication(
    vectors: DataFrame, query_blocks: int, target_blocks: int, copies: int
) -> DataFrame:
    """Add the block count columns, repartitioning first if ``copies`` is large.

    Repartitioning keeps the few scan tasks from having to write all the replicated rows.
    """
    if copies > _MAX_COPIES_WHILE_READING:
        vectors = spread(vectors, "id")
    return vectors.selectExpr(
        "*", f"{query_blocks} AS query_blocks", f"{target_blocks} AS target_blocks"
    )


def _group_exclusions(
    excluded: DataFrame, query_blocks: int, target_blocks: int
) -> DataFrame:
    """Group excluded ids by query and target block, keeping arrays small even for skewed keys."""
    return (
        excluded.selectExpr(
            "*", f"{_block('target_id', target_blocks)} AS target_block"
        )
        .groupBy(F.expr("query_id AS id"), "target_block")
        .agg(F.expr("collect_set(target_id) AS excluded_ids"))
        .selectExpr(
            "*",
            f"{_block('id', query_blocks)} AS query_block",
            f"{_EXCLUDED} AS role",
            "array() AS features",
        )
    )


def _union_tile_inputs(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Replicate each side across the other side's blocks and union the results.

    Unused arrays are empty rather than null, as Spark converts consecutive null arrays very slowly.
    """

    def replicate(
        vectors: DataFrame, role: int, side: str, other_side: str
    ) -> DataFrame:
        return vectors.selectExpr(
            "* EXCEPT (query_blocks, target_blocks)",
            f"{_block('id', f'{side}_blocks')} AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
            f"{role} AS role",
            "CAST(array() AS array<bigint>) AS excluded_ids",
        )

    return replicate(queries, _QUERY, "query", "target").unionByName(
        replicate(targets, _TARGET, "target", "query")
    )


def _block(key: str, num_blocks: int | str) -> str:
    return f"pmod(xxhash64({key}), {num_blocks})"


def _partition_tiles(rows: DataFrame, tile_expr: str, tile_count: int) -> TiledVectors:
    tiled_rows = rows.selectExpr(
        "* EXCEPT (query_block, target_block)", f"{tile_expr} AS tile"
    )
    return TiledVectors(distribute_blocks(tiled_rows, "tile", tile_count))
