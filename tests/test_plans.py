"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfwise import schemas
from shelfwise.operators import als, history, scoring, serving, statistics
from shelfwise.operators.blocks import PRODUCT, USER, RatingBlocks
from shelfwise.operators.joins import skew_join
from shelfwise.plans import layouts
from shelfwise.queries.shop import ShopDataset
from shelfwise.runtime import materialize
from shelfwise.sources import keyed
from shelfwise.sources.keyed import LookupKeys
from shelfwise.sources.layered import LayeredTable
from shelfwise.streaming.live import ScoringInputs
from shelfwise.streaming.scorer import lookup_product_lists
from tests.support import get_final_plan, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def shop(spark, sample_shop):
    return ShopDataset(spark, sample_shop)


def build_backlog_recs(shop):
    events = shop.events()
    scorer = scoring.build_backlog_scorer(
        events, shop.neighbours(), shop.ratings(), shop.recent_lists()
    )
    return scorer.with_lists(events)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_two_aggregations(spark, how):
    ratings_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id", "id"
    )
    with session_settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        counts_df = ratings_df.filter("id < 900").groupBy("user_id").count()
        joined_df = skew_join(ratings_df, counts_df, ["user_id"], how)
        assert "skew=true" in get_final_plan(joined_df.groupBy("user_id").max())


def test_scoring_scans_ratings_once_and_reads_only_id_columns(spark, shop):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(build_backlog_recs(shop))
    read_schemas = re.findall(r"/ratings\.parquet.*ReadSchema: (\S+)", plan)
    assert read_schemas == ["struct<user_id:bigint,product_id:bigint>"]


def test_exploded_messages_are_never_broadcast(shop):
    timeline = history.build_timelines(shop.events(), shop.ratings())
    assert "Broadcast" not in get_final_plan(history.event_histories(timeline))


def test_top_k_applies_partial_limit_before_shuffle(shop):
    plan = get_final_plan(history.recent_ratings(shop.ratings()))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_counting_ratings_reads_only_the_product_column(shop):
    counts_df = statistics.popular_products(
        statistics.totals_by(shop.ratings(), "product_id")
    )
    assert "ReadSchema: struct<product_id:bigint>" in get_final_plan(counts_df)


def test_small_batch_lookup_reads_only_matching_row_groups(spark, shop, tmp_path):
    path = str(tmp_path / "sorted.parquet")
    table = pa.table({"user_id": range(100_000)})
    pq.write_table(table, path, row_group_size=100, use_dictionary=False)
    user_keys = LookupKeys(spark.range(0, 100_000, 2000).toDF("user_id"))

    matched_df = user_keys.rows_of(spark.read.parquet(path))
    assert len(matched_df.collect()) == 50
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 50 * 100
    cache_df = user_keys.rows_of(shop.recent_lists(), "list_key", "userId:")
    assert "PushedFilters: [In(list_key" in get_final_plan(cache_df)


def get_scan_metrics(spark, build_query):
    """Run a query and return the total number of rows and files read by its file scans."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = build_query()
        assert result.collect()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scan_metrics = [leaves.apply(n).metrics() for n in range(leaves.size())]
    scan_metrics = [metrics for metrics in scan_metrics if metrics.contains("numFiles")]
    metric_names = ("numOutputRows", "numFiles")
    return [
        sum(metrics.apply(name).value() for metrics in scan_metrics)
        for name in metric_names
    ]


def test_batch_of_600_users_scans_small_fraction_of_each_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 200_000)
    total_rows = 1_500_000
    ids_df = spark.range(total_rows)
    ratings = layouts.publish_bucketed_by_user(
        ids_df.selectExpr("id AS user_id", "id AS product_id", "4 AS score", "0 AS ts"),
        f"{tmp_path}/ratings",
    )
    recent_table = LayeredTable(
        spark, f"{tmp_path}/recent", schemas.RECENT_LISTS, ["list_key"]
    )
    recent_table.start_from(
        ids_df.selectExpr("'userId:' || id AS list_key", "array('1:4') AS entries")
    )
    similarity_df = ids_df.selectExpr(
        "id AS product_id", "array(struct(-id product_id, 1D score)) AS recs"
    )
    inputs = ScoringInputs(similarity_df, ratings, recent_table)
    snapshot = inputs.load_similarities()

    for batch_size, max_files in ((600, 8), (1, 1)):
        batch_df = spark.range(7, total_rows, total_rows // batch_size).toDF("user_id")
        for build_query in (
            lambda: inputs.rated_by(LookupKeys(batch_df)),
            lambda: inputs.histories_of(LookupKeys(batch_df), 21),
            lambda: lookup_product_lists(batch_df, "user_id", snapshot.ranked),
            lambda: lookup_product_lists(batch_df, "user_id", snapshot.by_id),
        ):
            rows_read, files_read = get_scan_metrics(spark, build_query)
            assert (
                batch_size <= rows_read <= 200 * batch_size < total_rows / 10
                and files_read <= max_files
            )


def test_single_user_lookup_skips_most_sorted_ratings(spark, shop, location):
    sorted_df = layouts.publish_sorted_by_user(shop.ratings(), location).read(
        schemas.RATINGS
    )
    user_df = sorted_df.selectExpr("max(user_id) AS user_id")
    rows_read, _ = get_scan_metrics(
        spark, lambda: serving.rated_products(user_df, sorted_df)
    )
    assert rows_read < sorted_df.count() / 5


def test_large_batch_filters_layered_table_before_shuffle(spark, shop, location):
    table = LayeredTable(spark, location, schemas.LIVE_RECS, ["user_id"])
    for _ in range(2):
        table.upsert(shop.read(schemas.LIVE_RECS))
    extra_ids_df = spark.range(keyed.MAX_LISTED_KEYS)
    users_df = materialize(
        shop.ratings().select("user_id").union(extra_ids_df).distinct()
    )
    plan = get_final_plan(table.read(only=LookupKeys(users_df).rows_of))
    assert re.search(
        "Window .*Exchange hashpartitioning.*BroadcastHashJoin", plan, re.DOTALL
    )


def test_als_half_iteration_shuffles_factors_but_not_ratings(shop):
    with RatingBlocks(shop.ratings(), als.vector_bytes(4), block_rows=500) as blocks:
        solver = als.Solver(blocks, [0.1])
        product_factors = materialize(solver.random_vectors(PRODUCT, rank=4, seed=1))
        plan = get_final_plan(solver.solve_blocks(USER, product_factors))
    plan_above_ratings_scan = plan.split("InMemoryTableScan")[0]
    assert "FlatMapCoGroupsInArrow" in plan_above_ratings_scan
    assert "Exchange" not in plan_above_ratings_scan
