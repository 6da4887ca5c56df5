"""Real-time recommendations for a user who has just rated a product.

1. Candidates are the products most similar to the rated one that the user has not rated.
2. Evidence for a candidate is each of the user's recent ratings of a product similar to it.
3. Its priority is ``mean(similarity * score) + log10(high) - log10(low)`` over that evidence,
   where ``high`` and ``low`` count the high and the remaining ratings, each with a minimum of 1.

All stages use batch joins rather than per-event lookups. A *request* is a distinct row with a
``user_id`` and the rated ``product_id``. Any additional columns are part of the request key and are
passed through every stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import numbers
from shelfwise.operators import history
from shelfwise.operators.joins import skew_join
from shelfwise.operators.neighbours import Neighbours, bucket, tier
from shelfwise.operators.ranking import (
    collect_sorted,
    first_per_key,
    collect_recs,
    top_k,
)
from shelfwise.operators.recommend import rated_pairs
from shelfwise.operators.shelves import NeighbourLookup
from shelfwise.runtime import materialize, spread
from shelfwise.schemas import HISTORY
from shelfwise.settings import ScoringSettings
from shelfwise.sources.keyed import all_rows

REQUEST_KEYS = ["user_id", "product_id"]

_MAX_ITEMS_PER_ROW = 1900


def get_latest_user_events(events: DataFrame) -> DataFrame:
    """Return each user's latest event, whose recommendations supersede all earlier ones."""
    return first_per_key(events, ["user_id"], "ts DESC, message_id DESC")


def rated_by(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct rated user-product pairs for the users in ``requests``."""
    users = requests.select("user_id").distinct()
    return rated_pairs(skew_join(ratings, users, ["user_id"], "left_semi"))


def event_neighbors(requests: DataFrame, edges: DataFrame) -> DataFrame:
    """Join each request to its product's neighbours, adding ``candidate_id`` and ``similarity``."""
    neighbours = edges.selectExpr(
        "product_id", "similar_id AS candidate_id", "similarity"
    )
    return skew_join(requests, materialize(neighbours), ["product_id"])


def exclude_rated(candidates: DataFrame, rated: DataFrame) -> DataFrame:
    """Drop candidates that the user has already rated.

    In a replay, ``rated`` has a ``first_step`` and applies only to requests at or after that step.
    """
    join_keys = ["user_id", "candidate_id"]
    rated = rated.withColumnRenamed("product_id", "candidate_id")
    if "first_step" in rated.columns:
        return skew_join(
            candidates, rated, join_keys, "left_anti", also="step >= first_step"
        )
    return candidates.join(rated, join_keys, "left_anti")


def top_candidates(
    requests: DataFrame,
    ranked: DataFrame,
    rated: DataFrame,
    settings: ScoringSettings,
    max_tasks: int | None = None,
) -> DataFrame:
    """Return each request's top unrated neighbours in ``Neighbours.ranked``, ranked from 1.

    For 20 candidates, a user who rated ``n`` products needs only the first ``n + 20`` entries of a
    list. Joining on tier reads at most about twice that many, regardless of the list's length.
    """
    candidate_count = settings.candidate_count
    rated_counts = rated.groupBy("user_id").agg(F.expr("count(*) AS rated_count"))
    last_tier = tier(f"coalesce(rated_count, 0) + {candidate_count}")
    tiers = skew_join(requests, rated_counts, ["user_id"], "left").selectExpr(
        *requests.columns, f"explode(sequence(0, {last_tier})) AS tier"
    )
    tiers = spread(tiers, *requests.columns, max_tasks=max_tasks)
    neighbours = skew_join(tiers, all_rows(ranked), ["product_id", "tier"]).drop("tier")
    unrated = exclude_rated(neighbours, rated)
    return top_k(
        unrated, requests.columns, "similarity DESC, candidate_id", candidate_count
    )


def candidate_evidence(
    candidates: DataFrame,
    recent_ratings: DataFrame,
    neighbours: Neighbours,
    settings: ScoringSettings,
) -> DataFrame:
    """Return one row per candidate and recent rating that meets the similarity threshold.

    ``recent_ratings`` has ``position``, ``product_id`` and ``score``; its other columns form the
    history key. Similarity is looked up in the candidate's own list and defaults to 0 if missing.
    Histories are joined as arrays and lists as maps, which avoids shuffling the exploded pairs.
    """
    history_keys = _other_columns(recent_ratings, "position", "product_id", "score")
    entry_expr = "struct(position, product_id AS rated_id, score AS rated_score)"
    histories = recent_ratings.groupBy(
        *history_keys,
        F.expr(f"{bucket('product_id', neighbours.bucket_count)} AS bucket"),
    ).agg(F.expr(f"collect_list({entry_expr}) AS history"))
    with_history = skew_join(
        candidates.drop("similarity", "rank"), histories, history_keys
    )
    similarity_maps = all_rows(neighbours.by_id).withColumnRenamed(
        "product_id", "candidate_id"
    )
    pair_similarities = (
        skew_join(with_history, similarity_maps, ["candidate_id", "bucket"], "left")
        .selectExpr("* EXCEPT (bucket, history)", "inline(history)")
        .selectExpr(
            "* EXCEPT (similarities)",
            "coalesce(try_element_at(similarities, rated_id), 0D) AS similarity",
        )
    )
    return _as_evidence(pair_similarities, settings)


def _as_evidence(pair_similarities: DataFrame, settings: ScoringSettings) -> DataFrame:
    evidence = pair_similarities.filter(
        f"similarity >= {numbers.double_literal(settings.min_evidence_similarity)}"
    )
    is_high = f"rated_score > {numbers.double_literal(settings.high_score)} AS is_high"
    return evidence.selectExpr("*", is_high)


def priority_scores(evidence: DataFrame) -> DataFrame:
    """Compute ``high_count``, ``low_count`` and ``score`` per request and candidate with evidence."""
    rating_cols = ("position", "rated_id", "rated_score", "similarity", "is_high")
    return (
        evidence.groupBy(*_other_columns(evidence, *rating_cols))
        .agg(
            F.expr("count_if(is_high) AS high_count"),
            F.expr("count_if(NOT is_high) AS low_count"),
            F.expr("avg(similarity * rated_score) AS base"),
        )
        .selectExpr(
            "* EXCEPT (base)",
            "base + log10(greatest(high_count, 1)) - log10(greatest(low_count, 1)) AS score",
        )
    )


def with_lists(
    df: DataFrame, priorities: DataFrame, with_counts: bool = False
) -> DataFrame:
    """Add a possibly empty ``recs`` array, sorted by descending score, to each request in ``df``."""
    request_keys = _other_columns(
        priorities, "candidate_id", "high_count", "low_count", "score"
    )
    return skew_join(
        df, _lists(priorities, request_keys, with_counts), request_keys, "left"
    ).selectExpr(*df.columns, "coalesce(recs, array()) AS recs")


def _lists(
    priorities: DataFrame, request_keys: list[str], with_counts: bool = False
) -> DataFrame:
    count_fields = "high_count, low_count, " if with_counts else ""
    return collect_recs(
        priorities,
        request_keys,
        fields=f"candidate_id AS product_id, {count_fields}score",
        order=f"-{numbers.round_for_ranking('score')}, candidate_id",
    )


def _other_columns(df: DataFrame, *names: str) -> list[str]:
    return [name for name in df.columns if name not in names]


@dataclass(frozen=True)
class Scorer:
    """Scoring pipeline for a set of requests, given the users' rated products and histories."""

    requests: DataFrame
    neighbours: Neighbours
    rated: DataFrame
    recent: DataFrame
    settings: ScoringSettings = ScoringSettings()

    def candidates(self) -> DataFrame:
        return top_candidates(
            self.requests, self.neighbours.ranked, self.rated, self.settings
        )

    def evidence(self) -> DataFrame:
        return candidate_evidence(
            self.candidates(), self.recent, self.neighbours, self.settings
        )

    def priorities(self) -> DataFrame:
        return priority_scores(self.evidence())

    def with_lists(self, df: DataFrame, with_counts: bool = False) -> DataFrame:
        return with_lists(df, self.priorities(), with_counts)


def build_backlog_scorer(
    events: DataFrame,
    neighbours: Neighbours,
    ratings: DataFrame,
    recent_lists: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
) -> Scorer:
    """Score events against the stored ratings and the recent-ratings cache as they are now.

    The result depends only on user and product, so events that share both are scored once.
    Spark would take the parsed histories for as small as their lists, so they are stored first.
    """
    requests = events.select(*REQUEST_KEYS).distinct()
    recent_ratings = materialize(
        history.parse_history_lists(recent_lists, settings.history_size)
    )
    return Scorer(
        requests, neighbours, rated_by(requests, ratings), recent_ratings, settings
    )


def join_scores_to_events(events: DataFrame, scored: DataFrame) -> DataFrame:
    """Join scored backlog requests back to their events, identified by ``message_id``."""
    return skew_join(
        events.select("message_id", *REQUEST_KEYS), scored, REQUEST_KEYS
    ).drop("product_id")


def replay_lists(
    timeline: DataFrame,
    neighbours: Neighbours,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return each timeline message with point-in-time ``recs`` based on the items up to its step.

    Most users' items fit in a single row, so their candidates are selected with array functions.
    Only heavy users need one row per item, which distributes their work across many tasks.
    """
    messages = timeline.filter("message_id IS NOT NULL")
    item_counts = materialize(
        timeline.groupBy("user_id").agg(F.expr("count(*) AS item_count"))
    )
    is_heavy_user = f"item_count > {_MAX_ITEMS_PER_ROW}"
    heavy_users = materialize(item_counts.filter(is_heavy_user).select("user_id"))
    light_timeline, heavy_timeline = (
        skew_join(timeline, heavy_users, ["user_id"], how) for how in ("anti", "semi")
    )
    requests = materialize(
        skew_join(messages.select("step", *REQUEST_KEYS), item_counts, ["user_id"])
    )
    depth_expr = f"if({is_heavy_user}, 0, item_count) + {settings.candidate_count}"
    lookup = NeighbourLookup(neighbours, requests, depth_expr)

    prepared = _prepare_in_arrays(
        light_timeline, requests.filter(f"NOT {is_heavy_user}"), lookup, settings
    )
    if not heavy_users.isEmpty():
        heavy_prepared = _prepare_in_rows(
            materialize(heavy_timeline), neighbours, lookup, settings
        )
        prepared = prepared.unionByName(heavy_prepared)
    priorities = priority_scores(_as_evidence(lookup.similarities(prepared), settings))
    recs = _lists(
        spread(priorities.select("step", "candidate_id", "score"), "step"), ["step"]
    )
    return messages.join(recs, "step", "left").selectExpr(
        *messages.columns, "coalesce(recs, array()) AS recs"
    )


def _prepare_in_arrays(
    timeline: DataFrame,
    requests: DataFrame,
    lookup: NeighbourLookup,
    settings: ScoringSettings,
) -> DataFrame:
    """Build each request's candidates and recent ratings from per-user arrays.

    For 20 candidates, a user with ``n`` items needs only the first ``n + 20`` entries of a ranking.
    """
    candidate_count = settings.candidate_count
    history_size = settings.history_size
    ranking_cols = ("ranked_ids", "shelves")
    ranked = skew_join(requests, lookup.rankings, ["product_id"]).selectExpr(
        "step",
        "user_id",
        *(
            f"slice({name}, 1, item_count + {candidate_count}) AS {name}"
            for name in ranking_cols
        ),
    )
    user_items = (
        spread(timeline, "user_id")
        .groupBy("user_id")
        .agg(
            F.expr("sort_array(collect_list(struct(step, product_id, score))) AS items")
        )
        .selectExpr(
            "user_id",
            "items[0].step AS start",
            "items.product_id AS ids",
            "items.score AS scores",
        )
    )
    seen_count = "int(step - start + 1)"
    recent_slice = f"greatest(1, {seen_count} - {history_size - 1}), least({seen_count}, {history_size})"
    return ranked.join(user_items.hint("merge"), "user_id").selectExpr(
        "step",
        *ranking_cols,
        f"slice(array_except(ranked_ids, slice(ids, 1, {seen_count})), 1, {candidate_count}) AS candidate_ids",
        f"slice(ids, {recent_slice}) AS rated_ids",
        f"slice(scores, {recent_slice}) AS rated_scores",
    )


def _prepare_in_rows(
    timeline: DataFrame,
    neighbours: Neighbours,
    lookup: NeighbourLookup,
    settings: ScoringSettings,
) -> DataFrame:
    requests = timeline.filter("message_id IS NOT NULL").select(
        "message_id", "step", *REQUEST_KEYS
    )
    rated = timeline.groupBy(*REQUEST_KEYS).agg(F.expr("min(step) AS first_step"))
    products = materialize(requests.select("product_id").distinct())
    ranked = skew_join(
        all_rows(neighbours.ranked), products, ["product_id"], "left_semi"
    )
    candidates = top_candidates(requests, ranked, rated, settings)
    oldest_first = collect_sorted("struct(product_id, score)", "-position")
    recent_ratings = (
        history.event_histories(timeline, settings.history_size)
        .groupBy("message_id")
        .agg(F.expr(f"{oldest_first} AS items"))
    )
    return (
        lookup.in_order(candidates, "message_id", "step")
        .join(recent_ratings, "message_id")
        .selectExpr(
            "* EXCEPT (message_id, items)",
            "ranked_ids AS candidate_ids",
            "items.product_id AS rated_ids",
            "items.score AS rated_scores",
        )
    )


def lists_from_histories(
    recent_ratings: DataFrame,
    neighbours: Neighbours,
    rated: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return ``(user_id, recs)``, using each user's latest rating (position 0) as the event."""
    recent_ratings = recent_ratings.select(*HISTORY.columns)
    requests = recent_ratings.filter("position = 0").select(*REQUEST_KEYS)
    scorer = Scorer(requests, neighbours, rated, recent_ratings, settings)
    return scorer.with_lists(requests).drop("product_id")
