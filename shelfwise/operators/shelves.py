"""Group similarity lists into shards (the ``shelf`` column) that mostly co-locate neighbours.

Similar products have overlapping lists, so they tend to share the same MinHash. Sharding by that
hash lets a history be joined to a few shards instead of to every candidate's list.
Any other sharding would give the same scores but require more lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import skew_join
from shelfwise.operators.neighbours import Neighbours, bucket, tier
from shelfwise.runtime import materialize, spread
from shelfwise.sources.keyed import all_rows

# Each list is weighted by its own length, so a few very long lists do not shrink the other shards.
_PIECES_PER_SHELF, _ENTRIES_PER_PIECE = 1024, 128
_VISITS_PER_COPY = 20_000


class NeighbourLookup:
    """Sharded similarity lookup for ``requests`` that read at most ``depth`` entries of a ranking.

    ``depth`` may be a SQL expression over the request columns. ``rankings`` has one row per product:
    ``ranked_ids`` by descending similarity, and their shard ids in ``shelves``. Hot shards are
    replicated to avoid skew, so that no single task handles every lookup for a popular product.
    """

    def __init__(
        self, neighbours: Neighbours, requests: DataFrame, depth: int | str
    ) -> None:
        self._pieces = all_rows(neighbours.by_id)
        self._bucket_count = neighbours.bucket_count
        self._places = materialize(self._shelved_products())
        candidates = _prune_tiers_by_depth(all_rows(neighbours.ranked), requests, depth)
        self.rankings = materialize(self.in_order(candidates, "product_id"))
        self._copies = materialize(self._copies_of_busy_shelves(requests))

    def in_order(self, candidates: DataFrame, *keys: str) -> DataFrame:
        """Collect each key's ``candidates`` into ``ranked_ids``, with shard ids in ``shelves``.

        A neighbour with no list of its own has no shard. It defaults to 0, as any shard will do.
        """
        shard_assignments = self._places.toDF("candidate_id", "shelf")
        with_shards = spread(
            skew_join(candidates, shard_assignments, ["candidate_id"], "left"), *keys
        )
        entry_expr = (
            "struct(-similarity AS negated, candidate_id, coalesce(shelf, 0) AS shelf)"
        )
        return (
            with_shards.groupBy(*keys)
            .agg(F.expr(f"sort_array(collect_list({entry_expr})) AS best"))
            .selectExpr(
                *keys, "best.candidate_id AS ranked_ids", "best.shelf AS shelves"
            )
        )

    def similarities(self, requests: DataFrame) -> DataFrame:
        """Look up the ``similarity`` of each pair of a request's ``candidate_ids`` and ``rated_ids``.

        Requests must also include their ranking and ``rated_scores``. The output is partitioned by
        ``shelf`` and ``copy``, so grouping by those columns and the candidate needs no shuffle.
        """
        shard_ids_expr = (
            "transform(candidate_ids, x -> shelves[array_position(ranked_ids, x) - 1])"
        )
        shard_candidates_expr = "filter(candidate_ids, (x, i) -> homes[i] = shelf)"
        shard_requests = (
            requests.selectExpr(
                "* EXCEPT (ranked_ids, shelves)", f"{shard_ids_expr} AS homes"
            )
            .selectExpr("*", "explode_outer(array_distinct(homes)) AS shelf")
            .filter("shelf IS NOT NULL")
            .withColumn("candidate_ids", F.expr(shard_candidates_expr))
        )
        shard_requests = skew_join(
            shard_requests, self._copies, ["shelf"], "left"
        ).selectExpr(
            "* EXCEPT (homes, copies)", "pmod(hash(step), coalesce(copies, 1)) AS copy"
        )
        bucket_map_expr = (
            f"try_element_at(pieces, {bucket('rated_id', self._bucket_count)})"
        )
        return (
            shard_requests.join(
                self._contents().hint("merge"), ["shelf", "copy"], "left"
            )
            .selectExpr(
                "* EXCEPT (candidate_ids)",
                "explode_outer(candidate_ids) AS candidate_id",
            )
            .selectExpr(
                "* EXCEPT (lists)", "try_element_at(lists, candidate_id) AS pieces"
            )
            .selectExpr(
                "* EXCEPT (rated_ids)",
                "posexplode_outer(rated_ids) AS (place, rated_id)",
            )
            .selectExpr(
                "* EXCEPT (pieces, place, rated_scores)",
                "rated_scores[place] AS rated_score",
                f"coalesce(try_element_at({bucket_map_expr}, rated_id), 0D) AS similarity",
            )
        )

    def _shelved_products(self) -> DataFrame:
        """Return ``(product_id, shelf)``, splitting oversized MinHash groups across shards."""
        hashes_expr = "transform(array_append(map_keys(similarities), product_id), x -> xxhash64(x))"
        minhashes = self._pieces.groupBy("product_id").agg(
            F.expr(f"min(array_min({hashes_expr})) AS mark"),
            F.expr(f"ceil(sum(size(similarities)) / {_ENTRIES_PER_PIECE}) AS room"),
        )
        shard_count_expr = f"ceil(sum(room) / {_PIECES_PER_SHELF}) AS parts"
        return skew_join(
            minhashes, minhashes.groupBy("mark").agg(F.expr(shard_count_expr)), ["mark"]
        ).selectExpr(
            "product_id", "hash(mark, pmod(xxhash64(product_id), parts)) AS shelf"
        )

    def _copies_of_busy_shelves(self, requests: DataFrame) -> DataFrame:
        neighbour_shards = self.rankings.selectExpr(
            "product_id", "explode(array_distinct(shelves)) AS shelf"
        )
        return (
            neighbour_shards.join(requests.groupBy("product_id").count(), "product_id")
            .groupBy("shelf")
            .agg(F.expr(f"int(ceil(sum(count) / {_VISITS_PER_COPY})) AS copies"))
            .filter("copies > 1")
        )

    def _contents(self) -> DataFrame:
        """Build each shard replica's nested ``lists`` map, keyed by product, bucket and neighbour."""
        shard_assignments = materialize(
            self._places.join(self._copies, "shelf", "left")
        )
        replicated = self._pieces.join(shard_assignments, "product_id").selectExpr(
            "* EXCEPT (copies)", "explode(sequence(0, coalesce(copies, 1) - 1)) AS copy"
        )
        return (
            spread(replicated, "shelf", "copy")
            .groupBy("shelf", "copy", "product_id")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(bucket, similarities))) AS pieces"
                )
            )
            .groupBy("shelf", "copy")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(product_id, pieces))) AS lists"
                )
            )
        )


def _prune_tiers_by_depth(
    ranked: DataFrame, requests: DataFrame, depth: int | str
) -> DataFrame:
    """Keep the first tier of every ranking, plus any later tiers within a request's ``depth``."""
    tier_limits = requests.groupBy("product_id").agg(
        F.expr(f"max({tier(str(depth))}) AS last_tier")
    )
    tier_limits = materialize(tier_limits.filter("last_tier > 0"))
    (max_tier,) = tier_limits.selectExpr("coalesce(max(last_tier), 0)").first()
    later_tiers = ranked.filter(f"tier BETWEEN 1 AND {max_tier}")
    required_tiers = skew_join(
        later_tiers, tier_limits, ["product_id"], "left_semi", also="tier <= last_tier"
    )
    return ranked.filter("tier = 0").unionByName(required_tiers)
