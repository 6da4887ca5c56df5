"""Parquet table layout for key lookups, using partition pruning and page skipping.

Files are sorted by key and use small pages, so a lookup decodes only the pages containing its keys.
Large tables are instead sorted by a hash of the key (its slot) and partitioned into buckets by slot
range. A lookup then opens only the buckets containing its keys.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.operators.joins import skew_join

MAX_LISTED_KEYS = 5000
# Longest IN list that Parquet evaluates per key. The session's inFilterThreshold must allow it.
KEYS_PER_FILTER = 250
ROWS_PER_BUCKET = 2_000_000

_MAX_BUCKETS, _SLOTS_PER_BUCKET = 1 << 16, 1 << 15
_SLOT, _BUCKET_PREFIX = "key_slot", "bucket_of_"
_PAGE_ROWS, _ROW_GROUP_BYTES = 200, 16 << 20


def bucket_count(row_count: int) -> int:
    return min(max(math.ceil(row_count / ROWS_PER_BUCKET), 1), _MAX_BUCKETS)


def bucket_expr(key: str, buckets: int) -> str:
    """Return the SQL expression that computes the bucket ID for ``key``."""
    return f"({_slot_expr(key, buckets)} DIV {_SLOTS_PER_BUCKET})"


def page_options(key: str | None) -> dict[str, str]:
    """Return Parquet write options for files sorted and looked up by ``key``, if one is given."""
    if key is None:
        return {}
    return {
        "parquet.page.row.count.limit": str(_PAGE_ROWS),
        "parquet.block.size": str(_ROW_GROUP_BYTES),
        f"parquet.enable.dictionary#{key}": "false",
    }


def write_keyed(
    df: DataFrame,
    path: str,
    key: str,
    buckets: int,
    mode: str = "error",
    rebalance: bool = True,
) -> None:
    """Write ``df`` as Parquet, laid out for lookups by ``key``.

    Rebalancing produces one file for a typical bucket and splits buckets with hot keys across
    tasks. It can be disabled if ``df`` is already partitioned by bucket.
    """
    if buckets == 1:
        df.sortWithinPartitions(key).write.options(**page_options(key)).parquet(
            path, mode
        )
        return
    bucket_col = f"{_BUCKET_PREFIX}{buckets}"
    slot_expr = _slot_expr(key, buckets)
    bucketed_df = df.selectExpr(
        "*", f"{slot_expr} AS {_SLOT}", f"{bucket_expr(key, buckets)} AS {bucket_col}"
    )
    if rebalance:
        bucketed_df = bucketed_df.hint("rebalance", bucket_col)
    sorted_df = bucketed_df.sortWithinPartitions(bucket_col, _SLOT, key)
    sorted_df.write.options(**page_options(_SLOT)).parquet(
        path, mode, partitionBy=bucket_col
    )


def read_keyed(
    spark: SparkSession, paths: Sequence[str], schema: StructType, buckets: int
) -> DataFrame:
    """Read ``write_keyed`` output, with the layout columns ``LookupKeys.rows_of`` prunes on."""
    if buckets > 1:
        layout_schema = StructType.fromDDL(
            f"{_SLOT} int, {_BUCKET_PREFIX}{buckets} int"
        )
        schema = StructType([*schema, *layout_schema])
    return spark.read.schema(schema).parquet(*paths)


def all_rows(table: DataFrame) -> DataFrame:
    """Return a keyed table without its slot and bucket columns."""
    return table.drop(_SLOT, *_bucket_columns(table))


class LookupKeys:
    """A set of IDs to look up. ``distinct_ids`` must have one column and be cheap to reread."""

    def __init__(self, distinct_ids: DataFrame) -> None:
        (self._column,) = distinct_ids.columns
        self._ids = distinct_ids
        self._listed = sorted(row[0] for row in distinct_ids.take(MAX_LISTED_KEYS + 1))
        is_fully_collected = len(self._listed) <= MAX_LISTED_KEYS
        self._count = len(self._listed) if is_fully_collected else distinct_ids.count()

    def __len__(self) -> int:
        return self._count

    def rows_of(
        self, table: DataFrame, column: str | None = None, prefix: str = ""
    ) -> DataFrame:
        """Return only the rows whose ``column`` matches an ID, with any ``prefix`` prepended.

        The IDs are pushed down to the scan as an IN filter. Above ``MAX_LISTED_KEYS``, a semi-join
        is used instead, and every bucket containing one of the IDs is scanned in full.
        """
        column = column or self._column
        key_expr = f"concat('{prefix}', {self._column})" if prefix else self._column
        keys = self._ids.selectExpr(f"{key_expr} AS {column}")
        for bucket_col in _bucket_columns(table):
            table = table.filter(self._places_of(keys, bucket_col))
        table = all_rows(table)
        if self._count <= MAX_LISTED_KEYS:
            literals = [
                f"'{prefix}{id_}'" if prefix else f"{id_}L" for id_ in self._listed
            ]
            return table.filter(_build_in_filter(column, literals))
        if prefix:
            return table.join(keys, column, "left_semi")
        return skew_join(table, keys, [column], "left_semi")

    def _places_of(self, keys: DataFrame, bucket_col: str) -> str:
        """Build a predicate on the keys' buckets and, up to ``MAX_LISTED_KEYS``, their slots."""
        slot_expr = _slot_expr(
            keys.columns[0], int(bucket_col.removeprefix(_BUCKET_PREFIX))
        )
        if self._count > MAX_LISTED_KEYS:
            buckets = (
                keys.selectExpr(f"{slot_expr} DIV {_SLOTS_PER_BUCKET}")
                .distinct()
                .collect()
            )
            return _build_in_filter(bucket_col, [row[0] for row in buckets])
        slots = sorted({row[0] for row in keys.selectExpr(slot_expr).collect()})
        buckets = sorted({slot // _SLOTS_PER_BUCKET for slot in slots})
        return f"({_build_in_filter(bucket_col, buckets)}) AND ({_build_in_filter(_SLOT, slots)})"


def _slot_expr(key: str, buckets: int) -> str:
    return f"CAST(pmod(xxhash64({key}), {buckets * _SLOTS_PER_BUCKET}) AS int)"


def _bucket_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name.startswith(_BUCKET_PREFIX)]


def _build_in_filter(column: str, literals: Sequence[object]) -> str:
    offsets = range(0, len(literals), KEYS_PER_FILTER)
    chunks = (
        ", ".join(map(str, literals[start : start + KEYS_PER_FILTER]))
        for start in offsets
    )
    return " OR ".join(f"{column} IN ({chunk})" for chunk in chunks) or "false"
