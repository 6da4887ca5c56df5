import math
import time
from dataclasses import replace
from itertools import islice
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from shelfwise import schemas
from shelfwise.operators import als
from shelfwise.operators.blocks import PRODUCT, USER, RatingBlocks
from shelfwise.queries import model as queries
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import create_scratch_folder
from shelfwise.settings import ModelSettings, TuningSettings
from tests import brute_force
from tests.brute_force import assert_same_vectors, vectors_by_kind, vectors_of
from tests.support import assert_same_rows, make_df, rows_of, stop

SMALL_MODEL = ModelSettings(rank=4, sweeps=2, reg_param=0.1)
SMALL_GRID = TuningSettings(ranks=(2, 30), reg_params=(1.0, 0.05), sweeps=2)


@pytest.fixture(scope="module")
def shop(spark, odd_shop):
    return ShopDataset(spark, odd_shop)


@pytest.fixture(scope="module")
def warm_start(shop):
    """Return the ratings for products with stored factors, along with those factors."""
    product_factors = vectors_of(shop.model().product_factors)
    rows = brute_force.training_triples(shop.ratings().collect())
    return [row for row in rows if row[1] in product_factors], product_factors


def test_warm_start_matches_five_brute_force_iterations(spark, odd_shop, warm_start):
    *_, (user_factors, product_factors) = islice(
        brute_force.sweeps(*warm_start, 0.01), 5
    )
    result = queries.als_warm_start(spark, odd_shop).collect()
    assert_same_vectors(vectors_by_kind(result, "user"), user_factors)
    assert_same_vectors(vectors_by_kind(result, "product"), product_factors)


def test_splitting_hot_keys_across_blocks_preserves_factors_and_loss(
    spark, shop, warm_start
):
    rows, initial_factors = warm_start
    user_factors, product_factors = next(
        brute_force.sweeps(rows, initial_factors, 0.01)
    )
    ratings = make_df(spark, schemas.RATINGS, [(*row, 0) for row in rows])
    with RatingBlocks(ratings, als.vector_bytes(50), block_rows=24) as blocks:
        solver = als.Solver(blocks, [0.01])
        solution = solver.fit(
            solver.given_vectors(PRODUCT, shop.model().product_factors), 1
        )
        model = solver.model(*solution)
        loss, rmse = solver.loss_and_rmse(solution[1])
    assert_same_vectors(vectors_of(model.user_factors), user_factors)
    assert_same_vectors(vectors_of(model.product_factors), product_factors)
    assert loss == pytest.approx(
        brute_force.loss(rows, user_factors, product_factors, 0.01)
    )
    assert rmse == pytest.approx(brute_force.rmse(rows, user_factors, product_factors))


def test_half_iteration_with_many_blocks_runs_in_multiple_passes(
    spark, shop, warm_start, monkeypatch
):
    monkeypatch.setattr("shelfwise.operators.blocks.cores", lambda spark: 1)
    rows, initial_factors = warm_start
    ratings = make_df(spark, schemas.RATINGS, [(*row, 0) for row in rows])
    block_rows = math.ceil(len({row[:2] for row in rows}) / 5)
    with RatingBlocks(ratings, als.vector_bytes(50), block_rows) as blocks:
        assert blocks.passes(USER) == [range(0, 2), range(2, 4), range(4, 5)]
        solver = als.Solver(blocks, [0.01])
        solution = solver.solve(
            USER, solver.given_vectors(PRODUCT, shop.model().product_factors)
        )
    expected = brute_force.solve_user_factors(rows, initial_factors, 0.01)
    assert solution.count() == len(expected)
    assert_same_vectors(vectors_of(solver.factors(USER, solution)), expected)


def test_cache_eviction_between_iterations_does_not_change_factors(
    spark, shop, warm_start
):
    initial_factors = shop.model().product_factors
    with als.build_blocks_for_known_ids(
        PRODUCT, shop.ratings(), initial_factors
    ) as blocks:
        solver = als.Solver(blocks, [0.01])
        _, intermediate_factors = solver.fit(
            solver.given_vectors(PRODUCT, initial_factors), 1
        )
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        model = solver.model(*solver.fit(intermediate_factors, 1))
    *_, (_, product_factors) = islice(brute_force.sweeps(*warm_start, 0.01), 2)
    assert_same_vectors(vectors_of(model.product_factors), product_factors)


def test_hot_product_ratings_are_split_across_blocks(spark):
    ratings = spark.range(30_000).selectExpr(
        "id AS user_id", "if(id % 3 = 0, -1, id % 500) AS product_id", "4D AS score"
    )
    blocks = RatingBlocks(ratings, als.vector_bytes(4), block_rows=1000)
    assert max(len(row.peer_ids) for row in blocks.of(PRODUCT).collect()) < 2000


def test_training_stops_when_loss_improvement_is_within_tolerance(
    spark, odd_shop, warm_start
):
    rows, expected = warm_start[0], []
    for iteration, model in enumerate(
        islice(brute_force.sweeps(*warm_start, 0.01), 30), start=1
    ):
        loss = brute_force.loss(rows, *model, 0.01)
        expected.append((iteration, loss, brute_force.rmse(rows, *model)))
        if iteration > 1 and loss >= 0.99 * expected[-2][1]:
            break
    assert_same_rows(queries.als_until_converged(spark, odd_shop).collect(), expected)


def test_trained_model_minimises_loss_and_fits_sample_data(spark, sample_shop):
    rows = brute_force.training_triples(
        ShopDataset(spark, sample_shop).ratings().collect()
    )
    result = queries.als_train(spark, sample_shop).collect()
    user_factors = vectors_by_kind(result, "user")
    product_factors = vectors_by_kind(result, "product")
    assert user_factors.keys() == {row[0] for row in rows}
    assert {len(row.features) for row in result} == {50}
    assert_same_vectors(
        product_factors, brute_force.solve_product_factors(rows, user_factors, 0.01)
    )
    assert brute_force.rmse(rows, user_factors, product_factors) < 0.55 * np.std(
        [row[2] for row in rows]
    )
    assert_same_vectors(
        vectors_of(queries.item_factors(spark, sample_shop)), product_factors
    )


def test_factors_stay_finite_with_extreme_outlier_scores(spark):
    rows = [(user, product, 4.0, 0) for user in range(3) for product in range(3)]
    rows += [(9, product, 1.7e12, 0) for product in range(5, 9)]
    model = als.train(
        make_df(spark, schemas.RATINGS, rows + [(8, *row[1:]) for row in rows[9:]])
    )
    assert np.isfinite(list(vectors_of(model.product_factors).values())).all()


@pytest.mark.parametrize("length, raised", [(1e3, 0), (1e9, 1)])
def test_float32_solver_preserves_regularisation_or_reports_increase(
    spark, length, raised
):
    product_factors = (
        np.random.default_rng(0).random((8, 20), np.float32).astype(np.float64) / 4
    )
    product_factors[0] = np.float32(length / 4)
    rows = [(1, product, 5000.0 if product == 0 else 3.0) for product in range(8)]
    ratings = make_df(spark, schemas.RATINGS, [(*row, 0) for row in rows])
    solver = als.Solver(RatingBlocks(ratings, als.vector_bytes(20)), [0.001], "float32")
    product_factors_df = make_df(
        spark, schemas.PRODUCT_FACTORS, enumerate(product_factors.tolist())
    )
    user_factors_df = solver.factors(
        USER, solver.solve(USER, solver.given_vectors(PRODUCT, product_factors_df))
    )
    assert solver.raised_ridges == raised
    if not raised:
        expected = brute_force.solve_user_factors(rows, product_factors, 0.001)
        assert_same_vectors(vectors_of(user_factors_df), expected, tolerance=1e-5)


def test_scratch_dir_count_stays_constant_across_half_iterations(
    spark, shop, monkeypatch
):
    scratch_root = Path(urlparse(create_scratch_folder(spark)).path).parent
    dir_counts, original_solve = [], als.Solver.solve

    def solve_spy(*args):
        solution = original_solve(*args)
        dir_counts.append(len(list(scratch_root.iterdir())))
        return solution

    monkeypatch.setattr(als.Solver, "solve", solve_spy)
    als.train(shop.ratings(), replace(SMALL_MODEL, sweeps=3))
    assert dir_counts == [dir_counts[0]] + [dir_counts[0] + 1] * 5


def test_block_count_is_low_for_side_with_few_distinct_peers(spark):
    ratings = spark.range(60_000).selectExpr(
        "id DIV 60 user_id", "id % 60 product_id", "4D score"
    )
    block_counts = RatingBlocks(ratings, vector_bytes=1 << 20).block_counts
    assert (
        block_counts[USER] <= max(12, spark.sparkContext.defaultParallelism)
        and block_counts[PRODUCT] > 200
    )


def test_fold_in_refits_only_users_with_events(spark, odd_shop, shop):
    events = [row[1:] for row in shop.events().collect()]
    product_factors = vectors_of(shop.model().product_factors)
    active_user_ids = {row[0] for row in events}
    rows = brute_force.training_triples(shop.ratings().collect() + events)
    eligible_rows = [
        row for row in rows if row[0] in active_user_ids and row[1] in product_factors
    ]
    refitted_factors = brute_force.solve_user_factors(
        eligible_rows, product_factors, 0.01
    )

    result = queries.fold_in_users(spark, odd_shop)
    assert_same_vectors(
        vectors_of(result), vectors_of(shop.model().user_factors) | refitted_factors
    )
    assert {
        row.user_id for row in result.filter("refreshed").collect()
    } == refitted_factors.keys()


def test_backtest_outperforms_mean_baseline_on_sample_data(spark, sample_shop):
    rows = [
        row
        for row in ShopDataset(spark, sample_shop).ratings().collect()
        if row.ts is not None
    ]
    train_rows = brute_force.training_triples(
        row for row in rows if row.ts < queries.BACKTEST_CUTOFF
    )
    holdout_rows = brute_force.training_triples(
        row for row in rows if row.ts >= queries.BACKTEST_CUTOFF
    )
    user_ids, product_ids, scores = zip(*train_rows)

    result = queries.holdout_predictions(spark, sample_shop).collect()
    assert_same_rows(
        (row[:3] for row in result),
        (r for r in holdout_rows if r[0] in user_ids and r[1] in product_ids),
    )
    model_error = math.dist(*zip(*((row.score, row.prediction) for row in result)))
    baseline_error = math.dist(
        [row.score for row in result], [np.mean(scores)] * len(result)
    )
    assert 0.45 * baseline_error < model_error < baseline_error


def test_multi_pass_prediction_returns_each_pair_once(shop, monkeypatch):
    monkeypatch.setattr(RatingBlocks, "pass_count", lambda blocks, copies: 3)
    solver = als.Solver(RatingBlocks(shop.ratings(), 400), [0.1])
    model = shop.model()
    factor_dfs = [
        df.toDF("id", "features") for df in (model.user_factors, model.product_factors)
    ]
    user_factors, product_factors = map(vectors_of, factor_dfs)
    pairs = solver.blocks.pairs.select("user_id", "product_id")
    known_pairs = [
        (u, p) for u, p in pairs.collect() if u in user_factors and p in product_factors
    ]
    expected = [(u, p, [user_factors[u] @ product_factors[p]]) for u, p in known_pairs]
    assert_same_rows(solver.predict(pairs, *factor_dfs).collect(), expected)


def test_default_grid_search_outperforms_mean_baseline(spark, sample_shop):
    trials = sorted(queries.tuner_job(spark, sample_shop).collect())
    param_grid = [
        (rank, reg_param)
        for rank in (100, 200, 250)
        for reg_param in (1, 0.1, 0.01, 0.001)
    ]
    (best_trial,) = (trial for trial in trials if trial.is_best)
    assert [trial[1:3] for trial in trials] == param_grid
    assert len({(trial.test_rows, trial.baseline_rmse) for trial in trials}) == 1
    assert best_trial.rmse == min(trial.rmse for trial in trials)
    assert 0.4 < best_trial.rmse / best_trial.baseline_rmse < 0.9


@pytest.mark.parametrize(
    "query",
    [queries.als_train, queries.als_until_converged, queries.fold_in_new_products],
)
def test_empty_ratings_produce_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []


def test_best_params_returns_first_trial_with_null_rmse_for_empty_ratings(
    spark, empty_shop
):
    assert rows_of(queries.best_params(spark, empty_shop)) == [(100, 1.0, None)]


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="reg_param"):
        ModelSettings(reg_param=0)
    with pytest.raises(ValueError, match="train_share"):
        TuningSettings(train_share=1)
