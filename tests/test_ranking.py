import random

from shelfwise import schemas
from shelfwise.operators.ranking import (
    flatten,
    collect_recs,
    with_global_row_number,
    top_k,
)
from shelfwise.sources.tables import cluster_by
from tests.support import make_df, rows_of, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(5), rng.randrange(50), 1.0, 0) for _ in range(900)]
    rows += [(2, 7, 1.0, 0)] * 450
    rng.shuffle(rows)
    with session_settings(spark, NO_COALESCE_CONF):
        result = with_global_row_number(
            make_df(spark, schemas.RATINGS, rows), ["user_id", "product_id"], "number"
        )
    assert rows_of(result) == [(*row, n) for n, row in enumerate(sorted(rows), start=1)]


def test_cluster_by_splits_skewed_key_across_partitions(spark):
    skewed_df = spark.range(0, 9000, 1, 16).selectExpr(
        "if(id % 3 = 0, 5, id) AS user_id"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        partition_sizes = cluster_by(skewed_df, "user_id").rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 2000


def test_ranked_rows_round_trip_through_collect_recs_and_flatten(spark):
    rows = [(1, 30, 2.0, 0), (1, 10, 2.0, 0), (1, 20, 5.0, 0), (2, 10, None, 0)]
    top_k_df = top_k(
        make_df(spark, schemas.RATINGS, rows), ["user_id"], "score DESC, product_id", 2
    )
    assert rows_of(flatten(collect_recs(top_k_df, ["user_id"]))) == [
        (1, 1, 20, 5.0),
        (1, 2, 10, 2.0),
        (2, 1, 10, None),
    ]


def test_empty_list_flattens_to_rank_zero(spark):
    assert rows_of(flatten(make_df(spark, schemas.LIVE_RECS, [(1, [])]))) == [
        (1, 0, None, None)
    ]
