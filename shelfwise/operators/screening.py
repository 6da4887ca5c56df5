"""NumPy kernels that find the matching pairs of a tile within a single task.

All pairs are prefiltered with float32 matrix products, using a margin wider than the rounding error.
The few remaining pairs are rescored individually in float64. Results are therefore exact, do not
depend on the tiling, and tie exactly for identical vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfwise.functions.numbers import RANKING_DECIMALS
from shelfwise.operators.arrow import to_lists
from shelfwise.operators.tiles import Columns, Tile

_PAIRS_PER_BATCH = 1024
_TOP_K_WIDTH_FACTOR = 4


def best_matches(tile: Tile, k: int, cosine: bool, above: float) -> Iterator[Columns]:
    """Yield each query's top ``k`` targets scoring over ``above``; cosine excludes self-matches."""
    prefilter = _Float32Prefilter(tile, cosine, above)
    duplicate_ranks = count_preceding_duplicates(tile.targets.matrix)
    for chunk in tile.chunks():
        rows, columns = prefilter.contenders(chunk, k + cosine, duplicate_ranks)
        scores = _exact_scores(tile, rows, columns, cosine)
        eligible = scores > above
        if cosine:
            eligible &= tile.queries.ids[rows] != tile.targets.ids[columns]
        rows = rows[eligible]
        columns = columns[eligible]
        scores = scores[eligible]
        order = np.lexsort(
            [columns, -(scores.round(RANKING_DECIMALS) if cosine else scores), rows]
        )
        top_indices = order[positions_in_runs(rows[order]) < k]
        yield _matches(
            tile, rows[top_indices], columns[top_indices], scores[top_indices]
        )


def close_pairs(tile: Tile, threshold: float, unordered: bool) -> Iterator[Columns]:
    """Yield the pairs of different ids whose cosine similarity is strictly above ``threshold``."""
    prefilter = _Float32Prefilter(tile, cosine=True, above=threshold)
    for chunk in tile.chunks():
        results = [
            prefilter.passing(*subtile)
            for subtile in _iter_subtiles(tile, chunk, unordered)
        ]
        rows, columns, _ = _concat_results(results)
        is_valid = _is_valid_pair(tile, rows, columns, unordered)
        rows, columns = rows[is_valid], columns[is_valid]
        scores = _exact_scores(tile, rows, columns, cosine=True)
        is_match = scores > threshold
        yield _matches(tile, rows[is_match], columns[is_match], scores[is_match])


def close_lists(tile: Tile, threshold: float) -> Iterator[Columns]:
    """Yield ``close_pairs`` as one row per query, with cosines as fixed-point integer ``units``.

    A pair is kept only if its cosine is still above ``threshold`` after rounding.
    """
    scale = 10.0**RANKING_DECIMALS
    for pairs in close_pairs(tile, threshold, unordered=False):
        units = np.sign(pairs["score"]) * np.floor(np.abs(pairs["score"]) * scale + 0.5)
        indices = np.flatnonzero(units / scale > threshold)
        indices = indices[np.lexsort([-units[indices], pairs["query_id"][indices]])]
        query_ids, lengths = np.unique(pairs["query_id"][indices], return_counts=True)
        yield {
            "query_id": query_ids,
            "target_ids": to_lists(pairs["target_id"][indices], lengths),
            "units": to_lists(units[indices].astype(np.int32), lengths),
        }


def cosine_counts(tile: Tile, buckets_per_unit: int) -> Iterator[Columns]:
    """Count the unordered pairs per cosine ``bucket`` in a self-join tile."""
    queries = tile.queries.matrix * (buckets_per_unit / tile.queries.lengths)[:, None]
    targets = tile.targets.matrix / tile.targets.lengths[:, None]
    offset = buckets_per_unit + 0.5 * 10.0**-RANKING_DECIMALS
    counts = np.zeros(2 * buckets_per_unit + 1, np.int64)
    for chunk in tile.chunks():
        for rows, columns in _iter_subtiles(tile, chunk, unordered=True):
            bins = (queries[rows] @ targets[columns].T + offset).astype(np.intp)
            if _is_diagonal(tile):
                bins = bins[
                    _is_valid_pair(tile, rows[:, None], columns, unordered=True)
                ]
            counts += np.bincount(bins.ravel(), minlength=len(counts))
    nonempty_bins = np.flatnonzero(counts)
    buckets = np.minimum(nonempty_bins - buckets_per_unit, buckets_per_unit - 1).astype(
        np.int32
    )
    yield {"bucket": buckets, "pair_count": counts[nonempty_bins]}


def score_ranges(tile: Tile, above: float) -> Iterator[Columns]:
    """Yield dot product statistics per query: total count, count over ``above``, min and max."""
    prefilter = _Float32Prefilter(tile, cosine=False, above=above)
    on_threshold = ~tile.targets.matrix.any(axis=1) & (above == 0)
    for chunk in tile.chunks():
        subtiles = list(tile.patches(chunk))
        counts, needs_rescore = prefilter.rough_counts(subtiles, on_threshold)
        min_scores = np.full(len(chunk), np.inf)
        max_scores = np.full(len(chunk), -np.inf)
        for i, (rows, columns) in enumerate(subtiles):
            local_rows = np.flatnonzero(needs_rescore[i])
            scores = (
                tile.queries.matrix[rows[local_rows]]
                @ tile.targets.matrix.take(columns, axis=0).T
            )
            counts[i, local_rows] = _row_counts(scores > above)
            min_scores[local_rows] = np.minimum(
                min_scores[local_rows], scores.min(axis=1)
            )
            max_scores[local_rows] = np.maximum(
                max_scores[local_rows], scores.max(axis=1)
            )
        yield {
            "query_id": tile.queries.ids[chunk],
            "scored": np.full(len(chunk), len(tile.targets)),
            "above": counts.sum(axis=0),
            "lowest": min_scores,
            "highest": max_scores,
        }


class _Float32Prefilter:
    """Prefilter a tile's pairs using float32 vectors, scaled so that every score is in [-1, 1]."""

    def __init__(self, tile: Tile, cosine: bool, above: float) -> None:
        queries, targets = tile.queries, tile.targets
        query_scales = np.where(queries.lengths > 0, queries.lengths, 1.0)
        if cosine:
            target_scales = targets.lengths[:, None]
            thresholds = np.full(len(queries), above)
        else:
            target_scales = targets.lengths.max() or 1.0
            thresholds = above / query_scales / target_scales
        self._tile = tile
        self._queries = scale_to_float32(queries.matrix, query_scales[:, None])
        self._targets = scale_to_float32(targets.matrix, target_scales)
        self._margin = np.float32(
            2 * (queries.matrix.shape[1] + 4) * np.finfo(np.float32).eps
        )
        self._floors = thresholds.clip(-2, 2).astype(np.float32) - self._margin
        if above >= 0:
            self._floors[queries.lengths == 0] = np.inf

    def passing(self, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return rows, columns and float32 scores of subtile pairs that may pass the threshold."""
        return _filter_by_cutoff(
            self._scores(rows, columns), self._floors[rows], rows, columns
        )

    def rough_counts(
        self, subtiles: list[tuple[np.ndarray, np.ndarray]], on_threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of definite matches and a float64 rescore flag per subtile and row.

        A row is flagged if the subtile may contain its minimum or maximum score, or a score within
        the error margin of the threshold. Targets marked in ``on_threshold`` are known to score
        exactly the threshold and do not count as borderline.
        """
        summaries = []
        for rows, columns in subtiles:
            scores = self._scores(rows, columns)
            cutoffs = self._floors[rows, None]
            definite_counts = _row_counts(scores > cutoffs + 2 * self._margin)
            borderline_counts = (
                _row_counts(scores >= cutoffs)
                - definite_counts
                - on_threshold[columns].sum()
            )
            summaries.append(
                (
                    definite_counts,
                    borderline_counts,
                    scores.min(axis=1),
                    scores.max(axis=1),
                )
            )
        definite_counts, borderline_counts, min_scores, max_scores = map(
            np.array, zip(*summaries)
        )
        no_extrema = min_scores > min_scores.min(axis=0) + self._margin
        no_extrema &= max_scores < max_scores.max(axis=0) - self._margin
        return definite_counts, (borderline_counts != 0) | ~no_extrema

    def contenders(
        self, chunk: np.ndarray, k: int, duplicate_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and columns of the pairs that may be in their query's top ``k``.

        Columns are assigned to slots round-robin, and each query tracks its maximum score per slot.
        At least ``k`` distinct targets reach the k-th largest maximum, which gives a cutoff without
        sorting whole rows. The cutoff is updated each time the number of targets seen by a query
        doubles, and only the slots that reach it are scanned.
        """
        num_slots = max(128, 4 * k)
        running_maxima = np.full((len(chunk), num_slots), -np.inf, np.float32)
        cutoffs = self._floors[chunk]
        seen_counts, next_update = np.zeros((2, len(chunk)), np.int64)
        excluded_rows, excluded_columns = self._tile.excluded(chunk)
        max_duplicates = k + np.bincount(excluded_rows - chunk[0], minlength=1).max()
        column_order = excluded_columns.argsort()
        excluded = excluded_rows[column_order], excluded_columns[column_order]
        results = []
        for rows, columns in self._tile.patches(chunk, _TOP_K_WIDTH_FACTOR):
            columns = columns[duplicate_ranks[columns] < max_duplicates]
            if not len(columns):
                continue
            scores = self._scores(rows, columns)
            local_rows = rows - chunk[0]
            if len(excluded_rows):
                _mask_excluded_pairs(scores, rows, columns, *excluded)
            maxima = _slot_maxima(scores, num_slots)
            active_slots = local_rows, slice(maxima.shape[1])
            running_maxima[active_slots] = np.maximum(
                running_maxima[active_slots], maxima
            )
            seen_counts[local_rows] += len(columns)
            if len(
                stale_rows := local_rows[
                    seen_counts[local_rows] >= next_update[local_rows]
                ]
            ):
                cutoffs[stale_rows] = self._raised(
                    cutoffs[stale_rows], running_maxima[stale_rows], k
                )
                next_update[stale_rows] = 2 * seen_counts[stale_rows]
            results.append(
                _filter_slots_by_cutoff(
                    scores, maxima, cutoffs[local_rows], rows, columns
                )
            )
        rows, columns, scores = _concat_results(results)
        meets_cutoff = (
            scores >= self._raised(cutoffs, running_maxima, k)[rows - chunk[0]]
        )
        return rows[meets_cutoff], columns[meets_cutoff]

    def _raised(
        self, cutoffs: np.ndarray, running_maxima: np.ndarray, k: int
    ) -> np.ndarray:
        return np.maximum(
            cutoffs, np.partition(running_maxima, -k, axis=1)[:, -k] - self._margin
        )

    def _scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self._queries.take(rows, axis=0) @ self._targets.take(columns, axis=0).T


def scale_to_float32(vectors: np.ndarray, scales: np.ndarray | float) -> np.ndarray:
    """Return ``vectors / scales`` as float32 without allocating an intermediate float64 array."""
    return np.divide(vectors, scales, out=np.empty(vectors.shape, np.float32))


def _mask_excluded_pairs(
    scores: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    excluded_rows: np.ndarray,
    excluded_columns: np.ndarray,
) -> None:
    """Set a subtile's excluded pairs to ``-inf`` in place. The pairs must be sorted by column."""
    in_range = slice(*excluded_columns.searchsorted([columns[0], columns[-1] + 1]))
    positions = columns.searchsorted(excluded_columns[in_range])
    in_subtile = columns[positions] == excluded_columns[in_range]
    scores[
        rows.searchsorted(excluded_rows[in_range][in_subtile]), positions[in_subtile]
    ] = -np.inf


def top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th largest score. Needs at least ``k`` columns."""
    return np.partition(_slot_maxima(scores, max(256, 4 * k)), -k, axis=1)[:, -k].copy()


def _slot_maxima(scores: np.ndarray, num_slots: int) -> np.ndarray:
    """Return each row's maximum per slot. A column's slot is its index modulo ``num_slots``."""
    num_blocks, remainder = divmod(scores.shape[1], num_slots)
    if not num_blocks:
        return scores
    maxima = (
        scores[:, : num_blocks * num_slots]
        .reshape(len(scores), num_blocks, num_slots)
        .max(axis=1)
    )
    np.maximum(
        maxima[:, :remainder],
        scores[:, num_blocks * num_slots :],
        out=maxima[:, :remainder],
    )
    return maxima


def _filter_slots_by_cutoff(
    scores: np.ndarray,
    maxima: np.ndarray,
    cutoffs: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Filter like ``_filter_by_cutoff``, scanning only slots whose ``maxima`` reach the cutoff."""
    width = scores.shape[1]
    num_slots = maxima.shape[1]
    row, slot = np.divmod(np.flatnonzero(maxima >= cutoffs[:, None]), num_slots)
    column = np.arange(0, width, num_slots)[:, None] + slot
    values = scores.take(row * width + column, mode="clip")
    indices = np.flatnonzero((values >= cutoffs[row]) & (column < width))
    return (
        rows[row.take(indices, mode="wrap")],
        columns[column.take(indices)],
        values.take(indices),
    )


def _filter_by_cutoff(
    scores: np.ndarray, cutoffs: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    row, column = np.unravel_index(
        np.flatnonzero(scores >= cutoffs[:, None]), scores.shape
    )
    return rows[row], columns[column], scores[row, column]


def _row_counts(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1, dtype=np.int64)


def _concat_results(results: list[tuple[np.ndarray, ...]]) -> Iterator[np.ndarray]:
    empty_result = np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0, np.float32)
    return map(np.concatenate, zip(empty_result, *results))


def dot_products(
    queries: np.ndarray, targets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given pairs with a deterministic summation order."""
    scores = np.empty(len(rows))
    for start in range(0, len(rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        scores[batch] = (queries[rows[batch]] * targets[columns[batch]]).sum(axis=1)
    return scores


def _exact_scores(
    tile: Tile, rows: np.ndarray, columns: np.ndarray, cosine: bool
) -> np.ndarray:
    scores = dot_products(tile.queries.matrix, tile.targets.matrix, rows, columns)
    if cosine:
        scores /= tile.queries.lengths[rows] * tile.targets.lengths[columns]
    return scores


def _matches(
    tile: Tile, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray
) -> Columns:
    return {
        "query_id": tile.queries.ids[rows],
        "target_id": tile.targets.ids[columns],
        "score": scores,
    }


def count_preceding_duplicates(matrix: np.ndarray) -> np.ndarray:
    """Count the identical rows preceding each row. Only the first few can win a tie-break."""
    _, group_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )
    order = group_ids.argsort(kind="stable")
    return positions_in_runs(group_ids[order])[order.argsort()]


def positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_values)) - sorted_values.searchsorted(sorted_values)


def _is_diagonal(tile: Tile) -> bool:
    """Return whether a self-join tile uses the same block for its queries and targets."""
    return tile.queries.ids[0] == tile.targets.ids[0]


def _iter_subtiles(
    tile: Tile, chunk: np.ndarray, unordered: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over a chunk's subtiles.

    A diagonal tile contains each pair twice, so its lower triangle is skipped if ``unordered``.
    """
    upper_only = unordered and _is_diagonal(tile)
    return (
        subtile
        for subtile in tile.patches(chunk)
        if not upper_only or subtile[1][-1] > chunk[0]
    )


def _is_valid_pair(
    tile: Tile, rows: np.ndarray, columns: np.ndarray, unordered: bool
) -> np.ndarray:
    if unordered and _is_diagonal(tile):
        return rows < columns
    return tile.queries.ids[rows] != tile.targets.ids[columns]
