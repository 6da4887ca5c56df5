"""Tests for product exposure: the number of users each product is recommended to."""

import pytest

from shelfwise import schemas
from shelfwise.operators import serving
from shelfwise.operators.model import FactorModel
from tests.support import make_df, rows_of


@pytest.fixture
def inputs(spark):
    model = FactorModel(
        make_df(spark, schemas.USER_FACTORS, [(1, [1.0]), (2, [-1.0]), (3, [0.0])]),
        make_df(
            spark, schemas.PRODUCT_FACTORS, [(10, [1.0]), (20, [-1.0]), (30, [0.0])]
        ),
    )
    live_recs = [
        (1, [(10, 1.0), (20, 1.0), (20, 0.5), None, (None, 1.0)]),
        (1, [(20, 1.0), (40, 1.0)]),
        (3, None),
        (4, []),
        (None, [(40, 1.0)]),
    ]
    pairs = [
        (1, 10),
        (1, 10),
        (1, 40),
        (1, 50),
        (2, 10),
        *((user, 50) for user in range(3, 99)),
    ]
    ratings_df = make_df(
        spark, schemas.RATINGS, [(*pair, None, None) for pair in pairs]
    )
    return spark.createDataFrame(live_recs, schemas.LIVE_RECS.ddl), model, ratings_df


def test_exposure_counts_distinct_users_despite_duplicate_recs_and_ratings(inputs):
    assert rows_of(serving.product_exposure(*inputs)) == [
        (10, 3, 1, 1, 1, 0),
        (20, 0, 1, 1, 2, 2),
        (30, 0, 0, 0, 0, 0),
        (40, 1, 0, 2, 2, 1),
        (50, 97, 0, 0, 0, 0),
    ]


def test_only_ratings_of_recommended_products_are_deduplicated(inputs, monkeypatch):
    counts, original = [], serving.rated_pairs
    monkeypatch.setattr(
        serving, "rated_pairs", lambda df: counts.append(df.count()) or original(df)
    )
    serving.product_exposure(*inputs)
    assert counts == [3]
