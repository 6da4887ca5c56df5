"""Tests that the float32 prefilter never drops a match, even for adversarial vectors."""

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.operators import screening
from shelfwise.operators.arrow import to_vectors
from shelfwise.operators.tiles import Tile
from tests.test_task_memory import VECTORS, measure_peak_memory


def generate_adversarial_vectors(rng, count, base_vectors):
    """Generate vectors of widely varying norms, with duplicates and near-duplicates below float32 precision."""
    vectors = base_vectors[rng.integers(len(base_vectors), size=count)]
    noise = rng.choice([0, 1e-8, 1e-6, 1], size=(count, 1)) * rng.normal(
        size=vectors.shape
    )
    exponents = rng.integers(-30, 30) + rng.choice([0, 0, 0, -3], (count, 1))
    return (vectors + noise) * 10.0**exponents


def make_tile(queries, targets, excluded):
    def make_vector_table(vectors, first_id):
        return pa.table(
            {"id": first_id + np.arange(len(vectors)), "features": to_vectors(vectors)}
        )

    excluded_ids = pa.array(
        [np.flatnonzero(row) + 20 for row in excluded], pa.list_(pa.int64())
    )
    exclusions = pa.table({"id": np.arange(len(queries)), "excluded_ids": excluded_ids})
    tile = Tile(
        make_vector_table(queries, 0), make_vector_table(targets, 20), exclusions
    )
    tile.rows_per_chunk, tile.columns_per_patch = 16, 150
    return tile


def compute_all_scores(tile, cosine):
    scores = (tile.queries.matrix[:, None] * tile.targets.matrix).sum(axis=2)
    if cosine:
        scores /= np.outer(tile.queries.lengths, tile.targets.lengths)
        scores[tile.queries.ids[:, None] == tile.targets.ids] = -np.inf
    return scores


def collect_matches(batches):
    return sorted(match for batch in batches for match in zip(*batch.values()))


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize("seed", range(25))
def test_best_matches_equal_brute_force_top_k(seed, cosine):
    rng = np.random.default_rng(seed)
    base_vectors = rng.normal(size=(rng.choice([2, 30]), rng.choice([2, 50, 250])))
    queries = generate_adversarial_vectors(rng, 40, base_vectors)
    targets = generate_adversarial_vectors(rng, rng.choice([3, 700]), base_vectors)
    if not cosine:
        queries[0] = targets[0] = 0
    excluded = rng.random((40, len(targets))) < rng.choice([0, 0.1, 0.99], (40, 1)) * (
        seed % 2
    )
    k = rng.choice([1, 20, 200])
    threshold = rng.choice([0.0, -np.inf, -0.5, 0.5])
    tile = make_tile(queries, targets, excluded)

    expected = [
        (row, tile.targets.ids[column], scores[column])
        for row, scores in enumerate(
            np.where(excluded, -np.inf, compute_all_scores(tile, cosine))
        )
        for column in np.argsort(
            -(scores.round(9) if cosine else scores), kind="stable"
        )[:k]
        if scores[column] > threshold
    ]
    assert collect_matches(
        screening.best_matches(tile, k, cosine, threshold)
    ) == sorted(expected)


@pytest.mark.parametrize("seed", range(10))
def test_pairs_near_threshold_are_evaluated_in_float64(seed):
    rng = np.random.default_rng(seed)
    base_vectors = np.array([[1.0, 0.0], [3.0, 4.0]])
    queries = generate_adversarial_vectors(rng, 40, base_vectors)
    targets = generate_adversarial_vectors(rng, 400, base_vectors)
    tile = make_tile(queries, targets, excluded=np.zeros((40, 400)))
    scores = compute_all_scores(tile, cosine=True)
    expected = [
        (r, tile.targets.ids[c], scores[r, c]) for r, c in np.argwhere(scores > 0.6)
    ]
    assert (
        collect_matches(screening.close_pairs(tile, 0.6, unordered=False)) == expected
    )


def test_only_exclusions_within_patch_are_masked():
    scores = np.zeros((2, 3))
    rows = np.array([4, 5])
    columns = np.array([10, 12, 15])
    excluded = np.array([(4, 9), (4, 10), (5, 11), (5, 15), (4, 16)])
    screening._mask_excluded_pairs(scores, rows, columns, *excluded.T)
    assert np.argwhere(scores < 0).tolist() == [[0, 0], [1, 2]]


def test_cutoffs_update_only_when_scanned_target_count_doubles(monkeypatch):
    calls = []
    original_raised = screening._Float32Prefilter._raised
    monkeypatch.setattr(
        screening._Float32Prefilter,
        "_raised",
        lambda *args: calls.append(1) or original_raised(*args),
    )
    targets = np.linspace([1.0, 1.0], [9.0, 9.0], 32 * 4 * 150)
    tile = make_tile(np.ones((1, 2)), targets, excluded=np.zeros((1, len(targets))))
    top_matches = collect_matches(screening.best_matches(tile, 3, False, 0.0))
    assert [match[1] for match in top_matches] == list(tile.targets.ids[-3:])
    assert len(calls) == 7


@pytest.mark.parametrize("above", [0.0, 3.0, -2.0])
def test_score_ranges_are_exact_with_few_float64_fallbacks(above):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(16, 5))
    targets = rng.normal(size=(6000, 5))
    queries[0] = targets[::100] = 0
    queries[1] = [1, 0, 0, 0, 0]
    targets[[7, 207, 407, 607, 807], 0] = (
        above,
        above + 1e-12,
        above - 1e-12,
        9,
        9 + 1e-9,
    )
    tile = make_tile(queries, targets, excluded=np.zeros((16, 6000)))
    (ranges,), scores = screening.score_ranges(tile, above), compute_all_scores(
        tile, cosine=False
    )
    assert np.array_equal(ranges["above"], (scores > above).sum(axis=1))
    assert ranges["lowest"] == pytest.approx(scores.min(axis=1), rel=1e-13)
    assert ranges["highest"] == pytest.approx(scores.max(axis=1), rel=1e-13)

    patches = list(tile.patches(np.arange(16)))
    zero_mask = ~targets.any(axis=1) & (above == 0)
    assert (
        screening._Float32Prefilter(tile, False, above)
        .rough_counts(patches, zero_mask)[1]
        .mean()
        < 0.2
    )


def test_prefilter_does_not_allocate_float64_copy():
    tile = make_tile(VECTORS[:1], VECTORS, excluded=np.zeros((1, 0)))
    _, peak_bytes = measure_peak_memory(
        lambda: screening._Float32Prefilter(tile, cosine=True, above=0.6)
    )
    assert peak_bytes < 0.6 * VECTORS.nbytes
