"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import near_dedup
from shelfwise.llm.minhash import MinHash, sketch_distances
from shelfwise.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from shelfwise.operators.arrow import to_matrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows_of


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def make_edge_case_corpus():
    edit_chain = [generate_text("chain", 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], 3, step))
    base_text = generate_text("crowd", 100)
    suffix = generate_text("shared", 70)
    long_text = generate_text("long", 6000)
    return [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, 1 + n % 7, n) for n in range(90)),
        *(f"{generate_text(n, 5 + n % 20)} {suffix}" for n in range(50)),
        *edit_chain[::-1],
        *[base_text] * 30,
        *[
            long_text,
            replace_random_words(long_text, 40, 0),
            replace_random_words(long_text, 1500, 1),
            long_text[: len(long_text) * 9 // 10],
        ],
        *["ONE", "a b c d e", "a b c d e f", "A\tb  c\nd e", "É è", "é è"],
        *(generate_text(n) for n in range(100, 140)),
    ]


@pytest.mark.parametrize("width, block_documents", [(2, 8), (5, 256)])
def test_components_match_brute_force(spark, width, block_documents):
    texts = make_edge_case_corpus()
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "digest", "component", "n_shingles"
    )
    result = find_near_duplicates(docs, MinHash(width), block_documents)
    assert rows_of(result) == brute_force_clusters(texts, width)


def test_tile_size_is_bounded_with_duplicate_ids(spark, monkeypatch):
    original_by_tile = near_dedup._by_tile
    tile_sizes = []

    def spy_by_tile(df):
        tile_sizes.extend(
            row["count"] for row in original_by_tile(df).count().collect()
        )
        return original_by_tile(df)

    monkeypatch.setattr(near_dedup, "_by_tile", spy_by_tile)
    base_text = generate_text(0, 150)
    rows = [
        *[(7, base_text)] * 300,
        *((7, replace_random_words(base_text, 1, n)) for n in range(300)),
    ]
    docs = documents(
        spark,
        [
            *rows,
            (3, replace_random_words(base_text, 2, "other")),
            (9, generate_text(1)),
        ],
    )
    result = find_near_duplicates(docs, MinHash(2), block_documents=16)
    assert rows_of(result.groupBy("component_id").count()) == [(3, 601), (9, 1)]
    assert max(tile_sizes) <= 4 * 16


def test_large_cluster_uses_linear_number_of_bounded_tiles(spark, monkeypatch):
    original_confirm = near_dedup._Corpus._confirm
    tile_sizes = []

    def spy_confirm(corpus, routes):
        tile_sizes.extend(
            row["count"] for row in routes.groupBy("low", "high").count().collect()
        )
        return original_confirm(corpus, routes)

    monkeypatch.setattr(near_dedup._Corpus, "_confirm", spy_confirm)
    base_text = generate_text(0, 150)
    texts = [
        *(replace_random_words(base_text, 1, n) for n in range(1500)),
        *[base_text] * 1500,
    ]
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), MinHash(2), block_documents=32
    )
    assert rows_of(result.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(tile_sizes) < 2 * 1500 and max(tile_sizes) <= 4 * 32


def test_cluster_in_larger_bucket_of_unrelated_rows_is_routed_to_own_pivots(spark):
    members = spark.range(3000).selectExpr(
        "id AS row_id",
        "0 AS size_class",
        "explode(sequence(0L, if(id % 10 = 0, 30, 0))) AS bucket",
    )
    large_buckets = members.selectExpr("*", "if(bucket = 0, 3000L, 300L) AS size")
    routes = near_dedup._Corpus(None, None, MinHash(), 100)._meet_pivots(large_buckets)
    route_counts = routes.filter("row_id % 10 = 0").groupBy("row_id").count()
    assert route_counts.selectExpr("max(count)").first()[0] >= 30


def test_drop_near_duplicates_treats_id_as_one_document_and_preserves_columns(spark):
    a = generate_text("a", 100)
    b = generate_text("b", 100)
    rows = [
        (1, a),
        (1, a),
        (2, replace_random_words(a, 1, 0)),
        (2, b),
        (3, b),
        (None, a),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component", "sketch")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [row[0] for row in rows_of(deduplicated)] == [None, 1, 1, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [5, 200])
def test_pairs_at_threshold_pass_band_and_sketch_filters(size):
    minhash = MinHash(shingle_words=1)
    word_lists = [[f"w{pair}x{n}" for n in range(size)] for pair in range(1000)]
    full, truncated = (
        minhash.sign(pa.array([" ".join(words[:num_words]) for words in word_lists]))
        for num_words in (size, size * 4 // 5)
    )
    bands = [
        to_matrix(signatures.field("bands"), np.int64)
        for signatures in (full, truncated)
    ]
    distances = sketch_distances(
        *(to_matrix(s.field("sketch"), np.uint64) for s in (full, truncated))
    )
    assert (bands[0] == bands[1]).any(axis=1).all()
    assert ((distances <= minhash.max_distance) == np.eye(1000, dtype=bool)).all()
    estimates = minhash.estimate(distances.diagonal())
    assert abs(estimates.mean() - 0.8) < 0.005 and estimates.std() < 0.025
