"""Queries that train, tune, refresh and evaluate the ALS model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise import schemas
from shelfwise.operators import als, evaluation
from shelfwise.operators import model as models
from shelfwise.plans import layouts, promotion, training, tuning
from shelfwise.queries import sql_parts as sql
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import create_scratch_folder
from shelfwise.sources.versions import Version

BACKTEST_CUTOFF = 1_698_796_800  # 2023-11-01 00:00 UTC
PROMOTION_CUTOFF = 1_706_832_000  # 2024-02-02 00:00 UTC


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, product, score) training rows, keeping only finite scores."""
    return als.training_triples(ShopDataset(spark, data_dir).ratings())


TRAINING_TRIPLES_SQL = (
    "SELECT user_id, product_id, score FROM ratings WHERE isfinite(score)"
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to the training or test set using a deterministic 80/20 split."""
    version = layouts.publish_train_test_split(
        ShopDataset(spark, data_dir).ratings(), create_scratch_folder(spark)
    )
    return version.read(schemas.SPLIT_RATINGS)


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored ratings and return its published user and product factors."""
    return _read_factors(
        training.train_model(
            ShopDataset(spark, data_dir).ratings(), create_scratch_folder(spark)
        )
    )


def model_promotion_job(
    spark: SparkSession, data_dir: str, cutoff: int = PROMOTION_CUTOFF
) -> DataFrame:
    """Return a retrained model's factors with the old and new RMSE and the promotion decision."""
    dataset = ShopDataset(spark, data_dir)
    location = create_scratch_folder(spark)
    candidate = promotion.promote_if_better(
        dataset.ratings(),
        dataset.read(schemas.RATING_MESSAGES),
        cutoff,
        dataset.model(),
        f"{location}/candidates",
        f"{location}/serving",
    )
    dtypes = {
        "test_rows": "long",
        "old_rmse": "double",
        "new_rmse": "double",
        "promoted": "boolean",
    }
    decision_cols = {
        name: F.lit(candidate.note[name]).cast(dtype) for name, dtype in dtypes.items()
    }
    return _read_factors(candidate).withColumns(decision_cols)


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the stored ratings and return its product factors."""
    return als.train(ShopDataset(spark, data_dir).ratings()).product_factors


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factors after five ALS iterations warm-started from the stored product factors."""
    return _read_factors(_continue_training(spark, data_dir, training.StoppingRule()))


def als_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start ALS from the stored product factors and return the learning curve.

    Training stops once an iteration yields an improvement of 1% or less.
    """
    version = _continue_training(spark, data_dir, training.UNTIL_CONVERGED)
    return training.read_learning_curve(version)


def _continue_training(
    spark: SparkSession, data_dir: str, stop: training.StoppingRule
) -> Version:
    dataset = ShopDataset(spark, data_dir)
    return training.continue_training(
        dataset.ratings(),
        dataset.read(schemas.PRODUCT_FACTORS),
        create_scratch_folder(spark),
        stop,
    )


def _read_factors(published: Version) -> DataFrame:
    model = training.load_model(published)
    return models.union_by_kind(model.user_factors, model.product_factors)


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user factors after refitting the users with new rating events."""
    dataset = ShopDataset(spark, data_dir)
    return training.fold_in_users(
        dataset.events(),
        dataset.ratings(),
        dataset.model(),
        create_scratch_folder(spark),
    )


def fold_in_new_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest known products for each rated product missing from the stored model."""
    dataset = ShopDataset(spark, data_dir)
    neighbours = training.fold_in_new_products(
        dataset.events(),
        dataset.ratings(),
        dataset.model(),
        create_scratch_folder(spark),
    )
    return neighbours.select(
        "product_id", "rank", "observation_count", "similar_id", "similarity"
    )


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout errors from a grid search over three ranks and four regularisation values."""
    version = tuning.tune(
        ShopDataset(spark, data_dir).ratings(), create_scratch_folder(spark)
    )
    return version.read(schemas.TRIALS)


def tuner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve grid search trials, with the best one flagged by ``is_best``."""
    return evaluation.mark_best(als_grid_search(spark, data_dir))


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, regularisation parameter and RMSE of the best trial."""
    best_trial = evaluation.best_params(als_grid_search(spark, data_dir))
    return best_trial.select("model_rank", "reg_param", "rmse")


def holdout_predictions(
    spark: SparkSession, data_dir: str, cutoff: int = BACKTEST_CUTOFF
) -> DataFrame:
    """Train on ratings before ``cutoff`` and return those at or after it with their predictions."""
    version = training.backtest(
        ShopDataset(spark, data_dir).ratings(), cutoff, create_scratch_folder(spark)
    )
    return version.read(schemas.PREDICTIONS)


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each message whose user and product are both in the stored model."""
    dataset = ShopDataset(spark, data_dir)
    predictions = dataset.model().predict(dataset.events())
    return predictions.select("message_id", "user_id", "product_id", "prediction")


MESSAGE_PREDICTIONS_SQL = f"""
    WITH {sql.EVENTS}
    SELECT message_id, user_id, product_id, list_dot_product(u.features, p.features) AS prediction
    FROM events JOIN user_factors u USING (user_id) JOIN product_factors p USING (product_id)"""


def positive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive message predictions, i.e. those eligible for recommendation."""
    return models.positive_predictions(predict_ratings(spark, data_dir))


POSITIVE_PREDICTIONS_SQL = (
    f"SELECT * FROM ({MESSAGE_PREDICTIONS_SQL}) WHERE prediction > 0"
)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted scores for the stored ratings that the stored model can score."""
    dataset = ShopDataset(spark, data_dir)
    return evaluation.actual_vs_predicted(dataset.ratings(), dataset.model())


def _predictions_sql(ratings: str) -> str:
    return f"""
        SELECT user_id, product_id, score, ts,
               list_dot_product(u.features, p.features) AS prediction,
               count(*) OVER (PARTITION BY user_id, product_id) AS pair_rows
        FROM {ratings} JOIN user_factors u USING (user_id) JOIN product_factors p USING (product_id)
        WHERE isfinite(score)"""


ACTUAL_VS_PREDICTED_SQL = _predictions_sql("ratings")


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE on the stored ratings."""
    dataset = ShopDataset(spark, data_dir)
    return evaluation.model_rmse(dataset.ratings(), dataset.model())


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE on the rating messages, which were not used in training."""
    dataset = ShopDataset(spark, data_dir)
    return evaluation.model_rmse(dataset.events(), dataset.model())


def _rmse_sql(ratings: str) -> str:
    return f"""
        SELECT count(*) AS scored_rows,
               (SELECT count(*) FROM {ratings} WHERE isfinite(score)) - count(*) AS cold_rows,
               sqrt(sum(pair_rows * (score - prediction) ^ 2) / sum(pair_rows)) AS rmse,
               sqrt(avg((score - prediction) ^ 2)) AS plain_rmse
        FROM ({_predictions_sql(ratings)})"""


MODEL_RMSE_SQL = _rmse_sql("ratings")
MESSAGE_RMSE_SQL = f"WITH {sql.EVENTS} {_rmse_sql('events')}"
