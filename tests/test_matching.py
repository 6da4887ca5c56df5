"""Tests comparing vector-based recommendations and similar pairs with brute-force scoring."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise import schemas
from shelfwise.operators import parsing, recommend, similarity
from shelfwise.operators.model import FactorModel
from shelfwise.operators.ranking import flatten
from shelfwise.queries import streams
from shelfwise.queries.shop import ShopDataset
from shelfwise.settings import ListSettings
from tests import brute_force
from tests import odd_shop as odd_tables
from tests.brute_force import vectors_by_kind, vectors_of
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    rows_of,
    write_tables,
)

SMALL_BLOCK_SIZE = 17


@pytest.fixture(scope="module")
def shop(spark, odd_shop):
    return ShopDataset(spark, odd_shop)


def compute_pairwise_cosines(product_vectors):
    nonzero = {key: vector for key, vector in product_vectors.items() if vector.any()}
    return {
        a: {b: brute_force.cosine(nonzero[a], nonzero[b]) for b in nonzero if b != a}
        for a in nonzero
    }


def get_expected_similar_products(cosines):
    return [
        (key, round(cosine, 9))
        for key, cosine in brute_force.ranked(cosines, above=0.6)
    ]


def get_expected_user_recs(user_vector, product_vectors, k=20):
    scores = {
        key: brute_force.dot(user_vector, vector)
        for key, vector in product_vectors.items()
    }
    return brute_force.ranked(scores, k, above=0)


def test_thresholds_are_exclusive_and_zero_vectors_match_nothing(spark):
    vectors = [(1, [1, 0]), (2, [3, 4]), (3, [4, 3]), (4, [0, 0]), (5, [-1, 0])]
    products_df = make_df(spark, schemas.PRODUCT_FACTORS, vectors)
    users_df = make_df(spark, schemas.USER_FACTORS, [(1, [1, 0]), (2, [0, -1])])
    assert rows_of(
        similarity.similarity_lists(similarity.similar_pairs(products_df))
    ) == [
        (1, [(3, 0.8)]),
        (2, [(3, 0.96)]),
        (3, [(2, 0.96), (1, 0.8)]),
    ]
    user_recs = recommend.user_recs(FactorModel(users_df, products_df))
    assert rows_of(user_recs) == [(1, [(3, 4.0), (2, 3.0), (1, 1.0)])]


@pytest.mark.parametrize(
    "k, block_vectors", [(3, SMALL_BLOCK_SIZE), (20, SMALL_BLOCK_SIZE), (20, 4)]
)
def test_top_k_unrated_products_are_independent_of_block_size(shop, k, block_vectors):
    model = shop.model()
    rated = {row[:2] for row in shop.ratings().collect()}
    product_vectors = vectors_of(model.product_factors)
    expected = []
    for user, user_vector in vectors_of(model.user_factors).items():
        unrated = {
            key: vector
            for key, vector in product_vectors.items()
            if (user, key) not in rated
        }
        expected += [
            (user, rank, *entry)
            for rank, entry in enumerate(
                get_expected_user_recs(user_vector, unrated, k), 1
            )
        ]
    result = recommend.user_top_k(model, ListSettings(k), shop.ratings(), block_vectors)
    assert_same_rows(result.collect(), expected)


def test_cosine_results_are_independent_of_block_size(shop):
    factors_df = shop.model().product_factors
    cosines = compute_pairwise_cosines(vectors_of(factors_df))
    pairs = [(a, b, cosine) for a in cosines for b, cosine in cosines[a].items()]

    edges = similarity.similar_pairs(
        factors_df, block_vectors=SMALL_BLOCK_SIZE
    ).collect()
    assert_same_rows(edges, (pair for pair in pairs if pair[2] > 0.6))
    assert {tuple(edge) for edge in edges} == {(b, a, cosine) for a, b, cosine in edges}

    assert_same_rows(
        similarity.nearest_products(
            factors_df, factors_df, 4, SMALL_BLOCK_SIZE
        ).collect(),
        (
            (product, rank, *entry)
            for product, scores in cosines.items()
            for rank, entry in enumerate(brute_force.ranked(scores, 4), start=1)
        ),
    )
    histogram = similarity.cosine_histogram(
        factors_df, block_vectors=SMALL_BLOCK_SIZE
    ).collect()
    buckets = Counter(
        min(19, math.floor(round(20 * c, 9))) for a, b, c in pairs if a < b
    )
    assert {row.bucket: row.pair_count for row in histogram} == buckets


@pytest.mark.parametrize("threshold", [0.6, -0.5])
def test_merged_partial_similarity_lists_match_lists_built_from_edges(shop, threshold):
    factors_df = shop.model().product_factors
    edges_df = similarity.round_similarities(
        similarity.similar_pairs(factors_df, threshold), threshold
    )
    merged_df = similarity.build_rounded_similarity_lists(
        factors_df, threshold, SMALL_BLOCK_SIZE
    )
    assert rows_of(merged_df) == rows_of(similarity.similarity_lists(edges_df))


def test_popularity_recs_find_low_ranked_unrated_products(spark):
    unrated_ids = [0, 63, 64, 127, 128, 299]
    rated = {1: range(300), 2: set(range(300)) - set(unrated_ids), 3: unrated_ids}
    rows = [
        (user, product, None, None)
        for user, products in rated.items()
        for product in products
    ]
    users_df = spark.range(1, 5).toDF("user_id")
    result = recommend.recommend_popular_unrated(
        users_df, make_df(spark, schemas.RATINGS, rows)
    )
    expected = {2: unrated_ids, 3: range(1, 21), 4: range(20)}
    assert rows_of(result) == [
        (user, rank, product, 2)
        for user, products in expected.items()
        for rank, product in enumerate(products, start=1)
    ]


def test_end_to_end_recs_are_consistent_with_trained_factors(
    spark, odd_shop, shop, tmp_path
):
    result = streams.files_and_logs_to_live_recs(spark, odd_shop)
    cosines = compute_pairwise_cosines(vectors_by_kind(result.collect(), "product"))
    derived_tables = {
        schemas.RATINGS: parsing.load_ratings(
            shop.read(schemas.RATING_LINES)
        ).collect(),
        schemas.SIMILARITY_LISTS: [
            (key, get_expected_similar_products(cosines[key])) for key in cosines
        ],
        schemas.LIVE_RECS: [],
    }
    served_df = flatten(
        result.filter("kind = 'user'").selectExpr("id AS user_id", "recs")
    )
    data_dir = write_tables(tmp_path, odd_tables.tables() | derived_tables)
    assert_matches_sql(served_df, streams.LISTS_FROM_LOGS_SQL, data_dir)


def random_vectors(distribution, count, seed):
    """Generate easy, hard or degenerate vectors for cluster-based nearest-neighbour search."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, 12 if distribution == "unstructured" else 50))
    if distribution in ("clustered", "copies"):
        centroids = np.random.default_rng(0).normal(size=(40, 50))
        vectors = 0.7 * vectors + centroids[rng.integers(40, size=count)]
    if distribution == "copies":
        vectors[::3] = vectors[0]
    if distribution == "mixed":
        vectors[300:] = 0.7 * vectors[300:] + rng.normal(size=50)
    if distribution in ("sparse", "mixed"):
        vectors[:30] = vectors[30:60] + 0.8 * rng.normal(size=(30, 50))
    vectors[-1] = 0
    return vectors * rng.uniform(0.5, 2, size=(count, 1))


def make_factors_df(spark, table, vectors):
    return make_df(spark, table, enumerate(vectors.tolist()))


def assert_high_pair_recall(approx, exact):
    approx, exact = (
        {(a, b): cosine for a, b, cosine in rows} for rows in (approx, exact)
    )
    high_similarity_pairs = {pair for pair, cosine in exact.items() if cosine > 0.8}
    assert all(
        cosine == exact[a, b] == approx[b, a] for (a, b), cosine in approx.items()
    )
    assert len(approx) >= 0.9 * len(exact)
    assert len(high_similarity_pairs & approx.keys()) >= 0.98 * len(
        high_similarity_pairs
    )


def assert_high_top_k_recall(approx, exact):
    cutoffs = defaultdict(lambda: math.inf)
    recs_by_user = defaultdict(list)
    for row in exact:
        cutoffs[row.user_id] = min(cutoffs[row.user_id], row.score)
    for row in sorted(approx, key=lambda row: (-row.score, row.product_id)):
        recs_by_user[row.user_id].append(row.product_id)
        assert row.rank == len(set(recs_by_user[row.user_id]))
    assert Counter(row.user_id for row in approx) == Counter(
        row.user_id for row in exact
    )
    assert sum(row.score >= cutoffs[row.user_id] for row in approx) >= 0.9 * len(exact)
