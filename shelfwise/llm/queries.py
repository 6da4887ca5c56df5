"""Queries that run each corpus operator on a data directory and return a report for comparison.

The directory holds Parquet tables named ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``. The ``*_SQL`` constants are equivalent reference queries for DuckDB.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    chat,
    decontamination,
    exact_dedup,
    licenses,
    near_dedup,
    packing,
    quality,
    sharding,
    toxicity,
)
from shelfwise.llm.learning import is_held_out
from shelfwise.llm.minhash import MinHash
from shelfwise.llm.tokens import Vocabulary

QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 8

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels outside the 20% holdout set."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and the span of its highest-attention passage."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality(docs, training_labels(spark, data_dir))
    scored = quality.score_quality(docs, model)
    extra_exprs = (
        "key_passage.start AS passage_start",
        "key_passage.end AS passage_end",
    )
    return _predictions(scored, "quality", QUALITY_THRESHOLD, *extra_exprs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity, offending sentence count and first offending sentence."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    scored = toxicity.score_toxicity(docs, model).withColumn(
        "first", F.get("offending", 0)
    )
    extra_exprs = (
        "size(offending) AS n_offending",
        "substring(text, first.start + 1, first.end - first.start) AS first_offending",
    )
    return _predictions(scored, "toxicity", toxicity.THRESHOLD, *extra_exprs)


def _predictions(
    scored: DataFrame, score_col: str, threshold: float, *extra_exprs: str
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col(score_col).alias("score"),
        (F.col(score_col) >= threshold).cast("int").alias("predicted"),
        *map(F.expr, extra_exprs),
    )


EXACT_DUPLICATES_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    duplicate_groups = exact_dedup.find_copies(read(spark, data_dir, "documents"))
    return duplicate_groups.selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )


_LOWERCASE_TEXT_SQL = """
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE
    words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(w[i:i + 1], ' ') FOR i IN range(1, greatest(len(w), 2))]) s
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(*) n FROM shingles GROUP BY ALL),
    shared AS (
        SELECT x.doc_id a, y.doc_id b, count(*) n FROM shingles x JOIN shingles y USING (s)
        GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
           doc_id = min(other) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively by word-bigram Jaccard similarity of at least 0.8."""
    docs = read(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        docs, MinHash(shingle_words=2, threshold=0.8)
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice with its wording diff, or one for a document with none."""
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    notices = scanned.selectExpr("doc_id", "inline_outer(notices)")
    return notices.withColumns(
        {name: F.array_join(name, " | ") for name in ("missing", "added")}
    )


def shard_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 8 shards of equal row count, keyed by text to co-locate duplicates."""
    text_bytes_expr = "CAST(coalesce(text, '') AS binary)"
    docs = read(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"length({text_bytes_expr}) + 1L AS size",
        f"crc32({text_bytes_expr}) AS text_crc32",
        "'rows' AS law",
        f"xxhash64({text_bytes_expr}) AS text_hash",
    )
    assigned = sharding.assign_shards(docs, NUM_SHARDS, key="text_hash")
    return assigned.selectExpr(
        "* EXCEPT (text_hash)", "CAST(NULL AS int) AS grown_shard"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    sequences = packing.pack_documents(
        read(spark, data_dir, "documents"),
        Vocabulary(spark, plain_specials=False),
        packing.PackingSettings(window=2048, end_id=1, pad_powers_of_two=False),
    )
    checksum_expr = (
        "crc32(substring(input_ids, 4 * p.offset + 1, 4 * p.length)) AS ids_crc32"
    )
    piece_fields = f"p.doc_id, p.start, p.length, {checksum_expr}, p.doc_tokens, sequence_id, p.offset"
    return sequences.selectExpr(
        f"inline(transform(pieces, p -> struct({piece_fields})))"
    )


BENCHMARK_OVERLAP_SQL = rf"""
    WITH texts AS (
        SELECT doc_id, item_id,
               regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
        FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
    items AS (SELECT *, least(len(w), 10) AS n FROM texts WHERE doc_id IS NULL AND len(w) > 0),
    docs AS (FROM texts WHERE doc_id IS NOT NULL),
    windows AS (
        SELECT doc_id, item_id, n, unnest(range(1, len(w) - n + 2)) AS first,
               unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) p
        FROM (FROM items UNION ALL FROM docs, (SELECT DISTINCT n FROM items))),
    hits AS (
        SELECT d.doc_id, b.item_id::varchar AS item, unnest(range(d.first, d.first + d.n)) AS word
        FROM windows d JOIN windows b USING (p) WHERE d.doc_id IS NOT NULL AND b.doc_id IS NULL)
    SELECT doc_id, len(any_value(w)) AS n_words, count(DISTINCT word) AS n_hit,
           count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(word) > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def conversation_audit(turns: DataFrame) -> DataFrame:
    """Format conversations, decode the tokens, and hash the turns and the text included in the loss.

    Hashing is order-dependent, so the parts of a split conversation are shuffled to one task and
    streamed in order. Single-part conversations skip this shuffle.
    """
    vocabulary = Vocabulary(turns.sparkSession)
    examples = chat.format_conversations(turns, vocabulary, learn_to_stop=False)
    decoded = chat.decode_examples(examples, vocabulary).selectExpr(
        "conv_id",
        "part",
        "parts",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS turns",
        "length(loss_text) AS loss_chars",
        "loss_text AS loss",
        "length(formatted) AS formatted_chars",
    )
    multi_part = (
        decoded.filter("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    single_part = decoded.filter("parts = 1").selectExpr(
        "conv_id",
        "bigint(n_turns)",
        "sha2(turns, 256) AS turns_sha256",
        "bigint(loss_chars)",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(formatted_chars)",
    )
    return single_part.union(
        multi_part.mapInArrow(_hash_conversation_parts, single_part.schema)
    )


def _hash_conversation_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_audit_row(conv_id: int | None, parts: Iterator[dict]) -> dict:
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        hashers = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in parts:
            for name in ("n_turns", "loss_chars", "formatted_chars"):
                row[name] += part[name]
            for name, hasher in hashers.items():
                hasher.update(part[name].encode())
        return row | {
            f"{name}_sha256": hasher.hexdigest() for name, hasher in hashers.items()
        }

    parts = (part for batch in batches for part in batch.to_pylist())
    audit_rows = (
        build_audit_row(*conversation)
        for conversation in groupby(parts, lambda p: p["conv_id"])
    )
    while rows := list(islice(audit_rows, 1000)):
        yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)
