import pytest

from shelfwise import schemas
from shelfwise.operators import history, neighbours, scoring, shelves
from shelfwise.operators.neighbours import Neighbours
from shelfwise.operators.similarity import similarity_lists
from shelfwise.queries import realtime
from shelfwise.queries.shop import ShopDataset
from shelfwise.settings import ScoringSettings
from shelfwise.sources import keyed
from tests.support import (
    EDGES,
    assert_matches_sql,
    get_final_plan,
    make_df,
    rows_of,
    session_settings,
)


def get_recs_for_product_one(
    spark, edges, history_entries, rated=(), settings=ScoringSettings()
):
    """Return (product, high, low, score) recommendations for a user who just rated product 1."""
    events = make_df(spark, schemas.RATING_EVENTS, [(1, 9, 1, 5.0, 0)])
    scorer = scoring.build_backlog_scorer(
        events,
        Neighbours.from_lists(similarity_lists(make_df(spark, EDGES, edges))),
        make_df(
            spark, schemas.RATINGS, [(9, product, None, None) for product in rated]
        ),
        make_df(spark, schemas.RECENT_LISTS, [("userId:9", history_entries)]),
        settings,
    )
    recs = scorer.with_lists(events, with_counts=True).first().recs
    return [(*rec[:3], round(rec.score, 6)) for rec in recs]


def test_priority_scores_match_formula(spark):
    undirected_edges = [(1, 2, 0.9), (1, 3, 0.8), (1, 4, 0.7), (1, 5, 0.65)]
    undirected_edges += [(2, 6, 0.7), (2, 7, 0.8), (3, 7, 0.9), (3, 8, 0.7)]
    edges = undirected_edges + [
        (b, a, similarity) for a, b, similarity in undirected_edges
    ]
    history_entries = ["1:5.0", "6:4.0", "7:3.0", "8:1.0"]
    assert get_recs_for_product_one(
        spark, edges, history_entries, rated=[1, 4, 6, 7, 8]
    ) == [
        (2, 2, 1, 3.534363),
        (5, 1, 0, 3.25),
        (3, 1, 2, 2.165637),
    ]


def test_evidence_uses_candidate_similarity_list_with_inclusive_threshold(spark):
    edges = [
        (1, 2, 0.9),
        (1, 3, 0.9),
        (1, 4, 0.9),
        (2, 7, 0.4),
        (3, 7, 0.399),
        (7, 4, 0.9),
    ]
    assert get_recs_for_product_one(spark, edges, ["7:5"]) == [(2, 1, 0, 2.0)]


def test_history_is_truncated_to_21_entries_including_malformed(spark):
    edges = [(1, 2, 0.9), (1, 3, 0.9), (2, 7, 0.5), (3, 8, 0.5)]
    assert get_recs_for_product_one(spark, edges, [""] * 20 + ["7:2", "8:5"]) == [
        (2, 0, 1, 1.0)
    ]


def test_missing_similarity_counts_as_zero_when_threshold_is_zero(spark):
    settings = ScoringSettings(min_evidence_similarity=0)
    edges = [(1, 2, 0.9), (2, 7, 0.5)]
    assert get_recs_for_product_one(
        spark, edges, ["7:4", "8:1"], settings=settings
    ) == [(2, 1, 1, 1.0)]


@pytest.mark.parametrize("rated_count", [44, 45, 173, 990])
def test_candidate_limit_applies_after_filtering_rated_products(spark, rated_count):
    neighbour_ids = range(1000, 2000)
    edges = [
        (1, neighbour_id, 2 - neighbour_id / 1000) for neighbour_id in neighbour_ids
    ]
    edges += [(neighbour_id, 1, 0.5) for neighbour_id in neighbour_ids]
    recs = get_recs_for_product_one(
        spark, edges, ["1:4"], rated=neighbour_ids[:rated_count]
    )
    assert [rec[0] for rec in recs] == list(
        neighbour_ids[rated_count : rated_count + 20]
    )


def test_multi_pass_snapshot_contains_each_edge_once(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 20)
    monkeypatch.setattr(neighbours, "_ENTRIES_PER_PASS", 50)
    edges = [(a, b, 0.5 + b / 16) for a in range(30) for b in range(3)]
    snapshot = Neighbours.from_lists(similarity_lists(make_df(spark, EDGES, edges)))
    assert (
        rows_of(snapshot.ranked.select("product_id", "candidate_id", "similarity"))
        == edges
    )
    assert (
        rows_of(snapshot.by_id.selectExpr("product_id", "explode(similarities)"))
        == edges
    )


def test_event_histories_span_partitions(spark, odd_shop):
    shop = ShopDataset(spark, odd_shop)
    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "60",
    }
    with session_settings(spark, many_partitions_conf):
        timeline = history.build_timelines(shop.events(), shop.ratings())
    assert_matches_sql(
        history.event_histories(timeline), realtime.EVENT_HISTORIES_SQL, odd_shop
    )


def test_replay_is_independent_of_sharding_and_hot_user_threshold(
    spark, odd_shop, monkeypatch
):
    shop = ShopDataset(spark, odd_shop)
    counts_by_user = (
        history.build_timelines(shop.events(), shop.ratings())
        .groupBy("user_id")
        .count()
    )
    (median,) = counts_by_user.selectExpr("int(median(count))").first()
    monkeypatch.setattr(scoring, "_MAX_ITEMS_PER_ROW", median)
    monkeypatch.setattr(neighbours, "_ENTRIES_PER_BUCKET", 8)
    monkeypatch.setattr(shelves, "_PIECES_PER_SHELF", 16)
    monkeypatch.setattr(shelves, "_VISITS_PER_COPY", 10)
    replayed_df = realtime.replay_event_recs(spark, odd_shop)
    assert_matches_sql(replayed_df, realtime.REPLAYED_LISTS_SQL, odd_shop)


def test_mutual_neighbours_are_colocated_in_one_shard(spark):
    edges = [
        (a, b, 0.7) for a in range(60) for b in range(60) if a != b and a % 3 == b % 3
    ]
    snapshot = Neighbours.from_lists(similarity_lists(make_df(spark, EDGES, edges)))
    rankings = shelves.NeighbourLookup(
        snapshot, spark.range(1).toDF("product_id"), 20
    ).rankings.collect()
    assert {len(set(row.shelves)) for row in rankings} == {1}
    assert len({row.shelves[0] for row in rankings}) == 3


def test_oversized_list_does_not_split_other_lists_across_shards(spark):
    edges = [(a, b, 0.7) for a in range(30) for b in range(30) if a != b]
    long_list_df = spark.range(100, 20_000).selectExpr("99L", "id", "0.7D")
    snapshot = Neighbours.from_lists(
        similarity_lists(make_df(spark, EDGES, edges).union(long_list_df))
    )
    rankings = shelves.NeighbourLookup(
        snapshot, spark.range(1).toDF("product_id"), 20
    ).rankings
    assert len(set(rankings.filter("product_id = 0").first().shelves)) == 1


def test_rankings_are_truncated_by_requested_depth_per_product(spark):
    edges = [(a, b, 1 - b / 2000) for a in range(3) for b in range(10, 1000)]
    snapshot = Neighbours.from_lists(similarity_lists(make_df(spark, EDGES, edges)))
    requests = spark.createDataFrame(
        [(0, 64), (1, 65), (2, 20), (2, 193)], ["product_id", "n"]
    )
    rankings = shelves.NeighbourLookup(snapshot, requests, "n").rankings.select(
        "product_id", "ranked_ids"
    )
    expected_lengths = {0: 64, 1: 192, 2: 448}
    assert dict(rankings.collect()) == {
        a: list(range(10, 10 + n)) for a, n in expected_lengths.items()
    }


def test_multi_bucket_snapshot_is_written_without_extra_shuffle(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 20)
    recs_expr = "array(struct(-id AS product_id, 1D AS score)) AS recs"
    lists_df = spark.range(90).selectExpr("id AS product_id", recs_expr)
    plans = []
    original_sort = type(lists_df).sortWithinPartitions

    def sort_spy(df, *sort_cols):
        plans.append(get_final_plan(df))
        return original_sort(df, *sort_cols)

    monkeypatch.setattr(type(lists_df), "sortWithinPartitions", sort_spy)
    snapshot = Neighbours.from_lists(lists_df)
    assert snapshot.ranked.count() == 90
    assert keyed.all_rows(snapshot.by_id).columns == [
        "product_id",
        "bucket",
        "similarities",
    ]
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
