import pytest

from shelfwise import schemas
from shelfwise.operators import als
from shelfwise.operators.blocks import USER, RatingBlocks
from tests.support import make_df


def test_fold_in_builds_no_blocks_for_fixed_factors(spark, monkeypatch):
    built_sides = []
    original = RatingBlocks._blocks_by
    monkeypatch.setattr(
        RatingBlocks,
        "_blocks_by",
        lambda *args: built_sides.append(args[-1]) or original(*args),
    )
    ratings_df = make_df(spark, schemas.RATINGS, [(1, 7, 5.0, 0)])
    factors_df = make_df(spark, schemas.PRODUCT_FACTORS, [(7, [2.0])])
    assert als.fold_in(
        USER, ratings_df, factors_df, 1.0
    ).first().features == pytest.approx([2.0])
    assert built_sides == [USER]
