"""Pack documents into training sequences with best-fit decreasing bin packing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): a document is split only
if it exceeds the context window, into full-window pieces and one remainder. Pieces are placed
longest first, each in the open window with the least remaining capacity that fits it.

Documents are hash-partitioned into bounded pools that are packed independently. This takes one
shuffle, mixes the sources, and is deterministic across input partitionings and task retries. The
overhead is less than one extra window per pool.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import (
    ROW_BYTES,
    run_ids,
    run_positions,
    to_struct_array,
    run_offsets,
    sanitize_text,
)
from shelfwise.llm.tokens import Vocabulary
from shelfwise.llm.workers import limit_arrow_batch_size, release_memory
from shelfwise.operators.arrow import to_lists

SEQUENCES_SCHEMA = """
    sequence_id long, n_tokens long, input_ids binary,
    pieces array<struct<doc_id long, start long, length long, offset long, doc_tokens long>>
"""
_MAX_TASKS = 100_000
# Size tasks below a full pool, so that random skew rarely gives a task a second, tiny pool.
_PLANNED_FILL_RATIO = 0.8
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingSettings:
    """Settings for sequence packing.

    ``end_id`` is appended to each document, and ``pad_id`` pads sequences to ``window`` tokens.
    If ``pad_powers_of_two`` is false, sequences whose length is a power of two are not padded.
    ``pool_bytes`` is the amount of text packed together, which bounds task memory.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    pad_powers_of_two: bool = True
    pool_bytes: int = 20 << 20

    def __post_init__(self) -> None:
        if self.window < 1 or self.pool_bytes < 1:
            raise ValueError("window and pool_bytes must be positive")

    def padded_length(self, n_tokens: int) -> int:
        return (
            self.window
            if self.pad_powers_of_two or n_tokens.bit_count() > 1
            else n_tokens
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Return one row per sequence, with padded ``input_ids`` (little-endian uint32) and ``pieces``.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` in the
    document and at ``offset`` in the sequence. Every token belongs to exactly one piece.

    Null or empty text yields only the end token, a null ``doc_id`` stays null, and duplicate rows
    are each packed. Pieces of equal length are placed by ascending ``doc_id``. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 1
    num_tasks = min(
        math.ceil(total_bytes / (_PLANNED_FILL_RATIO * settings.pool_bytes)), _MAX_TASKS
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_emitted = 0
        for pool in _rebatch_into_pools(batches, settings.pool_bytes):
            task_id = pool["task"][0].as_py()
            for sequences in _pack_pool(pool, vocabulary, settings):
                local_ids = num_emitted + np.arange(len(sequences))
                num_emitted += len(sequences)
                yield sequences.add_column(
                    0, "sequence_id", pa.array(local_ids * num_tasks + task_id)
                )
            release_memory()

    return (
        texts.withColumn(
            "task", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_tasks)).cast("int")
        )
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCES_SCHEMA)
    )


class WindowCapacityIndex:
    """Index of open windows by remaining capacity, using a segment tree with a leaf per capacity.

    A leaf stores its capacity while some window has exactly that much left, and an internal node
    stores the maximum of its subtree. Lookups are O(log window), however many windows are open.
    """

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window_id: int, capacity: int) -> None:
        self._with_room[capacity].append(window_id)
        self._set(capacity, capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length``, if any, and return its id and free capacity."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        capacity = node - self._leaves
        window_id = self._with_room[capacity].pop()
        if not self._with_room[capacity]:
            self._set(capacity, 0)
        return window_id, capacity

    def _set(self, leaf: int, value: int) -> None:
        tree, node = self._most_room, self._leaves + leaf
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def best_fit_decreasing(lengths: np.ndarray, window: int) -> list[list[int]]:
    """Return the piece indices assigned to each window. Lengths must be from 1 to ``window``."""
    windows: list[list[int]] = []
    open_windows = WindowCapacityIndex(window)
    order = np.argsort(-lengths, kind="stable")
    for piece_idx, length in zip(order.tolist(), lengths[order].tolist()):
        window_id, capacity = open_windows.take_tightest(length) or (
            len(windows),
            window,
        )
        if window_id == len(windows):
            windows.append([])
        windows[window_id].append(piece_idx)
        if capacity > length:
            open_windows.add(window_id, capacity - length)
    return windows


def _rebatch_into_pools(
    batches: Iterable[pa.RecordBatch], pool_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into pools by cumulative byte offset, regardless of input batch boundaries."""
    buffered, current_pool_id, bytes_seen = [], 0, 0
    for batch in batches:
        byte_offsets = bytes_seen + run_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        bytes_seen = byte_offsets[-1]
        pools = np.unique(
            byte_offsets[:-1] // pool_bytes, return_index=True, return_counts=True
        )
        for pool_id, start, count in zip(*pools):
            if pool_id != current_pool_id:
                yield pa.concat_batches(buffered)
                buffered, current_pool_id = [], pool_id
            buffered.append(batch.slice(start, count))
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_pool(
    pool: pa.RecordBatch, vocabulary: Vocabulary, settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    token_ids, counts = vocabulary.encode(pool["text"])
    token_ids = np.insert(token_ids, run_offsets(counts)[1:], settings.end_id).astype(
        "<i4", copy=False
    )
    doc_tokens = counts.astype(np.int64) + 1

    piece_counts = -(-doc_tokens // settings.window)
    doc_idx = run_ids(piece_counts)
    start = run_positions(piece_counts) * settings.window
    length = np.minimum(doc_tokens[doc_idx] - start, settings.window)
    piece_tokens = np.split(token_ids, run_offsets(length)[1:-1])
    padding = np.full(settings.window, settings.pad_id, "<i4")

    windows = best_fit_decreasing(length, settings.window)
    for batch_start in range(0, len(windows), _SEQUENCES_PER_BATCH):
        batch = windows[batch_start : batch_start + _SEQUENCES_PER_BATCH]
        piece_idx = np.concatenate(batch)
        sizes = np.array([len(members) for members in batch])
        piece_offsets = run_offsets(length[piece_idx])
        sequence_offsets = piece_offsets[run_offsets(sizes)]
        n_tokens = np.diff(sequence_offsets)
        input_ids = [
            b"".join(
                [
                    *(piece_tokens[p] for p in members),
                    padding[: settings.padded_length(n) - n],
                ]
            )
            for members, n in zip(batch, n_tokens.tolist())
        ]
        pieces = to_struct_array(
            doc_id=pool["doc_id"].take(doc_idx[piece_idx]),
            start=start[piece_idx],
            length=length[piece_idx],
            offset=piece_offsets[:-1] - np.repeat(sequence_offsets[:-1], sizes),
            doc_tokens=doc_tokens[doc_idx[piece_idx]],
        )
        yield pa.record_batch(
            {
                "n_tokens": n_tokens,
                "input_ids": input_ids,
                "pieces": to_lists(pieces, sizes),
            }
        )
