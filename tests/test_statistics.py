from collections import Counter, defaultdict
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfwise import schemas
from shelfwise.operators import sketches, statistics
from shelfwise.plans import statistics as rankings
from shelfwise.queries import statistics as queries
from shelfwise.queries.shop import ShopDataset
from tests.support import make_df, rows_of, session_settings, stop

# The second rating falls on 31 January in UTC and on 1 February in Shanghai.
RATINGS = [
    (1, 10, 5.0, 1577836800),
    (2, 10, 3.0, 1580486400),
    (1, 10, 4.0, 1580601600),
    (2, 20, 2.0, 1580601600),
    (3, 20, 3.0, 1580688000),
    (3, 30, 5.0, 1580688000),
]


def read_rows_in_file_order(version, table):
    files = sorted(Path(version.path(table)).glob("*.parquet"))
    return [
        tuple(row.values()) for path in files for row in pq.read_table(path).to_pylist()
    ]


def test_rankings_are_written_in_sort_order(spark, location):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        version = rankings.rebuild_statistics(
            make_df(spark, schemas.RATINGS, RATINGS), location
        )
    assert read_rows_in_file_order(version, schemas.POPULAR_PRODUCTS) == [
        (30, 1),
        (20, 2),
        (10, 3),
    ]
    assert read_rows_in_file_order(version, schemas.AVERAGE_SCORES) == [
        (30, 5.0),
        (10, 4.0),
        (20, 2.5),
    ]
    assert read_rows_in_file_order(version, schemas.MONTHLY_POPULAR_PRODUCTS) == [
        (20, 2, 202002),
        (10, 1, 202002),
        (30, 1, 202002),
        (10, 2, 202001),
    ]


def test_popular_products_supports_descending_order(spark):
    totals = statistics.totals_by(
        make_df(spark, schemas.RATINGS, RATINGS), "product_id"
    )
    assert statistics.popular_products(totals, descending=True).first() == (10, 3)


@pytest.mark.parametrize("zone, january", [("UTC", 2), ("Asia/Shanghai", 1)])
def test_views_derive_month_in_configured_time_zone(spark, zone, january):
    statistics.register_views(make_df(spark, schemas.RATINGS, RATINGS), zone)
    assert (
        spark.sql("SELECT * FROM ratings_by_month WHERE year_month = 202001").count()
        == january
    )


def test_incremental_batches_match_full_rebuild_and_are_idempotent(spark, tmp_path):
    def make_ratings_df(rows):
        return make_df(spark, schemas.RATINGS, rows)

    full_rebuild = rankings.rebuild_statistics(
        make_ratings_df(RATINGS), f"{tmp_path}/whole", "Asia/Shanghai"
    )
    location = f"{tmp_path}/in_parts"
    rankings.rebuild_statistics(make_ratings_df(RATINGS[4:]), location, "Asia/Shanghai")
    for batch_id, rows in [
        ("a", RATINGS[2:4]),
        ("b", RATINGS[:2]),
        ("a", RATINGS[2:4]),
    ]:
        latest_version = rankings.apply_rating_batch(
            make_ratings_df(rows), location, batch_id
        )
    assert rows_of(rankings.read_overview(latest_version)) == rows_of(
        rankings.read_overview(full_rebuild)
    )


def test_batch_rewrites_only_affected_months(spark, location):
    january_row = (1, 10, 1.0, 1_577_900_000)
    null_ts_row = (1, 10, 1.0, None)
    rankings.rebuild_statistics(
        make_df(spark, schemas.RATINGS, [*RATINGS, null_ts_row]), location
    )
    for batch_id, rows in enumerate([[null_ts_row], [], [january_row]]):
        latest_version = rankings.apply_rating_batch(
            make_df(spark, schemas.RATINGS, rows), location, str(batch_id)
        )
    assert read_rows_in_file_order(
        latest_version, schemas.MONTHLY_POPULAR_PRODUCTS
    ) == [(10, 3, 202001)]
    monthly_df = latest_version.read(schemas.MONTHLY_POPULAR_PRODUCTS).filter(
        "product_id = 10"
    )
    assert rows_of(monthly_df) == [(10, 1, 202002), (10, 2, None), (10, 3, 202001)]
    assert (10, 6) in rows_of(latest_version.read(schemas.POPULAR_PRODUCTS))


def assert_within_popularity_bounds(approx_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row.product_id: row.estimated_count for row in approx_rows}
    assert all(row.total_ratings == total for row in approx_rows)
    assert {
        product for product, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert exact_counts[product] >= total / 2000
        assert abs(estimate - exact_counts[product]) <= total / 2000


def test_sketch_finds_heavy_hitters_when_products_far_outnumber_counters(spark):
    product_id_expr = (
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN -id ELSE bigint(sqrt(id % 90000)) END"
    )
    ratings = spark.range(0, 600_000, 1, 5).selectExpr(
        f"{product_id_expr} AS product_id"
    )
    exact_counts = dict(ratings.groupBy("product_id").count().collect())
    assert_within_popularity_bounds(
        sketches.approx_popular_products(ratings).collect(), exact_counts
    )


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop", "empty_shop"])
def test_sketch_estimates_are_within_error_bounds(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    ratings = ShopDataset(spark, data_dir).ratings().collect()
    popularity_estimates = queries.approx_popular_products(spark, data_dir).collect()
    assert_within_popularity_bounds(
        popularity_estimates, Counter(row.product_id for row in ratings)
    )

    raters = defaultdict(list)
    for user, product, _, ts in ratings:
        if ts is not None:
            for month in (0, int(f"{datetime.fromtimestamp(ts, timezone.utc):%Y%m}")):
                raters[product, month].append(user)
    rater_estimates = queries.approx_distinct_raters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rater_estimates) == sorted(raters)
    for product, month, rating_count, estimate in rater_estimates:
        distinct_count = len(set(raters[product, month]))
        assert rating_count == len(raters[product, month])
        assert abs(estimate - distinct_count) <= max(2, 0.05 * distinct_count)


def test_overall_distinct_count_deduplicates_raters_across_months(spark):
    ratings = spark.range(300_000).selectExpr(
        "id % 100000 * 8589934593 AS user_id",
        "1L AS product_id",
        "id DIV 100000 * 2700000 AS ts",
    )
    rater_estimates = sketches.approx_distinct_raters(ratings).collect()
    assert sorted(row.year_month for row in rater_estimates) == [
        0,
        197001,
        197002,
        197003,
    ]
    assert all(abs(row.estimated_users - 100_000) < 5000 for row in rater_estimates)
