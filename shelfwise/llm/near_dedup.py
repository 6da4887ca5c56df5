"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact Jaccard verification.

Candidate pairs are never materialized as rows. Documents that share an LSH bucket are sorted into
bounded blocks, with similar documents adjacent. Two blocks form a tile if a bucket has members in
both. Each tile compares sketches, fetches the texts of the remaining candidates, and emits only the
edges needed to connect the verified matches.

Cost stays linear for large clusters. Exact duplicates are linked by digest and excluded from later
stages. Members of an oversized bucket are first compared with a few pivots, which merges most of
them into one component; only those outside it are then compared with the rest of the bucket. No
candidate is ever dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfwise.llm.bloom import BlockedBloomFilter
from shelfwise.llm.minhash import SIGNATURE_SCHEMA, MinHash, sketch_distances
from shelfwise.llm.texts import run_offsets, sanitize_text, apply_text_kernel
from shelfwise.operators.arrow import to_matrix, to_packed
from shelfwise.operators.groups import connected_components
from shelfwise.operators.joins import skew_join
from shelfwise.operators.ranking import first_per_key, with_global_row_number
from shelfwise.runtime import materialize, materialized, eager_shuffle_cleanup, spread

BLOCK_DOCUMENTS = 256
_PIVOTS = 3
# Texts under twice this size use the full block capacity; each further doubling halves it.
_SHORT_TEXT_BYTES = 8192
_TILE_KEYS = ("low", "high")


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component. Text is split on
    ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle.
    Null, empty or blank text yields none and never matches. The similarity threshold is inclusive.

    Rows that share a ``doc_id`` are treated as one document, with the matches of all their texts.
    Rows with a null id never match and are kept. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    corpus = _Corpus.sign(docs, minhash, block_documents)
    return (
        _sort_merge_join(corpus.signatures, corpus.components(), "doc_id", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .selectExpr("*", "doc_id <=> component_id AS kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all columns unchanged."""
    duplicate_ids = _find_duplicate_ids(docs, minhash, block_documents)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


@materialized
def _find_duplicate_ids(
    docs: DataFrame, minhash: MinHash, block_documents: int
) -> DataFrame:
    return _Corpus.sign(docs, minhash, block_documents).components().select("doc_id")


@dataclass(frozen=True)
class _Corpus:
    """Corpus ``texts`` keyed by digest, and the materialized ``signatures`` of all rows.

    Comparisons use a surrogate ``row_id``, so tile size stays bounded however many rows share a
    ``doc_id``.
    """

    texts: DataFrame
    signatures: DataFrame
    minhash: MinHash
    block_documents: int

    @classmethod
    def sign(cls, docs: DataFrame, minhash: MinHash, block_documents: int) -> _Corpus:
        rows = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        size_class = f"int(log2(greatest(octet_length(text) / {_SHORT_TEXT_BYTES}, 1)))"
        rows = rows.selectExpr(
            "*", "unhex(sha2(text, 256)) digest", f"{size_class} AS size_class"
        )
        hashed = apply_text_kernel(rows, minhash.sign, SIGNATURE_SCHEMA).drop("text")
        signatures = materialize(
            hashed.withColumn("row_id", F.monotonically_increasing_id())
        )
        return cls(rows.select("digest", "text"), signatures, minhash, block_documents)

    def components(self) -> DataFrame:
        """Return ``(doc_id, component)`` for each document connected to a smaller id."""
        valid_signatures = self.signatures.filter(
            "n_shingles > 0 AND doc_id IS NOT NULL"
        )
        with eager_shuffle_cleanup(valid_signatures.sparkSession):
            return _components(
                self._near_links(valid_signatures).union(
                    _exact_duplicate_edges(valid_signatures)
                ),
                "doc_id",
            )

    @materialized
    def _near_links(self, signatures: DataFrame) -> DataFrame:
        """Return enough edges to connect all similar texts, using each text's first document."""
        members = _bucket_members(first_per_key(signatures, ["digest"], "doc_id"))
        oversized_buckets = members.filter(f"size > {self.block_documents}")
        pivot_components = _components(
            self._confirm(self._meet_pivots(oversized_buckets)), "row_id"
        )
        remaining_edges = self._confirm(
            self._meet_bucket_mates(
                _unresolved_bucket_members(members, pivot_components), pivot_components
            )
        )
        return _to_document_edges(pivot_components.union(remaining_edges), signatures)

    def _blocks(self, assignments: DataFrame) -> DataFrame:
        """Assign documents to blocks, ordered by size class, ``home`` bucket and component."""
        ordered = with_global_row_number(
            assignments, ["size_class", "home", "component", "row_id"], "number"
        )
        capacity_expr = f"greatest(shiftright({self.block_documents}, size_class), 1)"
        block_expr = f"(number DIV {capacity_expr}) * 32 + size_class AS block"
        return ordered.selectExpr("row_id", "component", "bucket", block_expr)

    def _meet_pivots(self, oversized_buckets: DataFrame) -> DataFrame:
        """Build one tile per block from its documents and the pivots of their sampled buckets."""
        pivot_exprs = ", ".join(
            f"min_by(row_id, xxhash64(row_id, {seed}))" for seed in range(_PIVOTS)
        )
        pivots = oversized_buckets.groupBy("bucket").agg(
            F.expr(f"array({pivot_exprs}) AS pivots")
        )
        blocks = self._blocks(
            _assign_buckets(oversized_buckets).selectExpr("*", "row_id AS component")
        )
        block_pivots = skew_join(
            blocks.select("block", "bucket").distinct(), pivots, ["bucket"]
        )
        return (
            blocks.select("block", "row_id")
            .union(block_pivots.selectExpr("block", "explode(pivots)").distinct())
            .selectExpr(
                "block AS low",
                "block AS high",
                "block",
                "row_id",
                "row_id AS component",
            )
        )

    def _meet_bucket_mates(
        self, members: DataFrame, pivot_components: DataFrame
    ) -> DataFrame:
        """Route documents to tiles that compare unresolved members with the rest of their bucket."""
        assignments = _sort_merge_join(
            _assign_buckets(members), pivot_components, "row_id", "left"
        )
        blocks = self._blocks(
            assignments.withColumn("component", F.coalesce("component", "row_id"))
        )
        block_members = _sort_merge_join(members, blocks.drop("bucket"), "row_id")
        bucket_blocks = materialize(
            block_members.groupBy("bucket", "block").agg(
                F.expr("collect_set(struct(row_id, component)) AS documents"),
                F.expr("bool_or(NOT component <=> largest.component) AS has_stray"),
            )
        )
        other_blocks = bucket_blocks.selectExpr(
            "bucket", "block AS other", "has_stray AS other_has_stray"
        )
        block_pairs = _sort_merge_join(
            bucket_blocks.filter("has_stray"), other_blocks, "bucket"
        ).union(
            _sort_merge_join(
                bucket_blocks.filter("NOT has_stray"),
                other_blocks.filter("other_has_stray"),
                "bucket",
            )
        )
        return (
            block_pairs.groupBy("block", "other")
            .agg(
                F.expr("array_distinct(flatten(collect_list(documents))) AS documents")
            )
            .selectExpr(
                "least(block, other) AS low",
                "greatest(block, other) AS high",
                "block",
                "inline(documents)",
            )
        )

    @materialized
    def _confirm(self, tile_members: DataFrame) -> DataFrame:
        """Verify each tile's candidates and return enough component edges to connect all matches."""
        minhash = self.minhash
        sketches = _sort_merge_join(tile_members, self.signatures, "row_id").select(
            *_TILE_KEYS, "block", "component", "digest", "sketch"
        )
        candidates = materialize(
            _by_tile(sketches).applyInArrow(
                lambda tile: _find_tile_candidates(tile, minhash),
                "low long, high long, component long, digest binary, partners binary",
            )
        )
        probed = BlockedBloomFilter(candidates.select("digest")).probe(
            self.texts, "digest", "wanted"
        )
        texts = first_per_key(
            probed.filter("wanted").drop("wanted"), ["digest"], "digest"
        )
        return _by_tile(_sort_merge_join(candidates, texts, "digest")).applyInArrow(
            lambda tile: _verify_tile_candidates(tile, minhash),
            "row_id long, component long",
        )


def _sort_merge_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join. Both sides grow with the corpus, so neither should be broadcast."""
    return left.join(right.hint("merge"), key, how)


def _to_document_edges(row_edges: DataFrame, signatures: DataFrame) -> DataFrame:
    """Map both endpoints of each edge from ``row_id`` to ``doc_id``."""
    ids = signatures.select("row_id", "doc_id")
    dst_ids = ids.toDF("component", "other").hint("merge")
    doc_edges = skew_join(
        _sort_merge_join(row_edges, ids, "row_id"), dst_ids, ["component"]
    )
    return doc_edges.select("doc_id", "other")


@materialized
def _exact_duplicate_edges(signatures: DataFrame) -> DataFrame:
    """Return edges from exact duplicates to the smallest ``doc_id`` with the same digest."""
    id_ranges = signatures.groupBy("digest").agg(
        F.expr("min(doc_id) first"), F.expr("max(doc_id) last")
    )
    duplicate_digests = materialize(id_ranges.filter("first < last"))
    return _sort_merge_join(signatures, duplicate_digests, "digest").select(
        "doc_id", "first"
    )


def _bucket_members(unique_signatures: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton LSH bucket, with the bucket's ``size``."""
    entries = unique_signatures.selectExpr(
        "row_id", "size_class", "explode(bands) AS bucket"
    )
    # Counting size_class gives both uses of entries the same plan, so the bands are shuffled once.
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("size_class").alias("size"))
        .filter("size > 1")
    )
    return materialize(skew_join(entries, shared_buckets.hint("merge"), ["bucket"]))


def _components(edges: DataFrame, node_col: str) -> DataFrame:
    return connected_components(edges).toDF(node_col, "component")


def _assign_buckets(members: DataFrame) -> DataFrame:
    """Assign each document its largest bucket as ``home``, and one hash-sampled ``bucket``.

    The largest bucket may come from boilerplate, so its pivots may not resemble the document.
    """
    return members.groupBy("size_class", "row_id").agg(
        F.expr("max(struct(size, bucket)) AS home"),
        F.expr("min_by(bucket, xxhash64(row_id, bucket)) AS bucket"),
    )


def _unresolved_bucket_members(
    members: DataFrame, pivot_components: DataFrame
) -> DataFrame:
    """Return all members of the buckets that are not contained in a single component.

    ``largest`` holds the bucket's largest component, if any. Members outside it are unresolved.
    """
    with_roots = pivot_components.union(
        pivot_components.select("component", "component").distinct()
    )
    largest_components = (
        _sort_merge_join(members, with_roots, "row_id")
        .groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.expr("max(struct(count, component)) AS largest"))
    )
    with_largest = skew_join(
        members, largest_components.hint("merge"), ["bucket"], "left"
    )
    return materialize(with_largest.filter("NOT size <=> largest.count"))


def _by_tile(rows: DataFrame) -> GroupedData:
    return spread(rows, *_TILE_KEYS).groupBy(*_TILE_KEYS)


def _find_tile_candidates(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return the texts that have a candidate match within the sketch distance threshold.

    ``partners`` is a bitmap of each text's candidates that come later in digest order.
    """
    tile = tile.take(np.unique(tile["digest"].to_numpy(), return_index=True)[1])
    sketches = to_matrix(tile["sketch"], np.uint64)
    component = tile["component"].to_numpy()
    block = tile["block"].to_numpy()
    is_candidate = sketch_distances(sketches, sketches) <= minhash.max_distance
    is_candidate &= component[:, None] != component
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= block[:, None] != block
    has_candidate = is_candidate.any(axis=1)
    bitmaps = np.packbits(
        np.triu(is_candidate[has_candidate][:, has_candidate]), axis=1
    )
    packed = to_packed(bitmaps) if has_candidate.any() else pa.array([], pa.binary())
    rows = tile.select([*_TILE_KEYS, "component", "digest"]).filter(has_candidate)
    return rows.append_column("partners", packed)


def _verify_tile_candidates(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify candidates on their full shingle sets, skipping pairs that are already connected."""
    tile = tile.sort_by("digest")
    is_candidate = (
        np.unpackbits(to_matrix(tile["partners"], np.uint8), axis=1, count=len(tile))
        > 0
    )
    shingle_sets = minhash.full_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    is_member = np.zeros(max(shingles[-1] for shingles in shingle_sets) + 1, bool)
    initial_labels = tile["component"].to_numpy()
    labels = initial_labels.copy()
    for row, shingles in enumerate(shingle_sets):
        candidates = np.flatnonzero(is_candidate[row] & (labels != labels[row]))
        if not len(candidates):
            continue
        is_member[shingles] = True
        hits = is_member[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        is_member[shingles] = False
        intersections = np.add.reduceat(
            hits, run_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            minhash.are_linked(
                intersections, sizes[row] + sizes[candidates] - intersections
            )
        ]
        merged_labels = np.append(labels[matches], labels[row])
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    edges = np.unique(
        np.column_stack([initial_labels, labels])[initial_labels != labels], axis=0
    )
    return pa.table({"row_id": edges[:, 0], "component": edges[:, 1]})
