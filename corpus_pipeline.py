"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py <input tables directory> <new output directory>

Removes toxic documents, exact duplicates, near-duplicates and benchmark-contaminated documents, in
that order, then packs the rest. Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the
previous stage's output and ``sf_dir`` holds the ``documents``, ``labels`` and ``benchmark`` tables.

The four filters only drop rows and preserve all input columns. Null text is treated as empty, so
one null or empty document is kept and packed as just the end token id. Duplicate rows are reduced
to one. Exact deduplication keeps the largest id; near-deduplication keeps the smallest. Texts are
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from shelfwise.llm.minhash import MinHash
from shelfwise.llm.queries import read, training_labels
from shelfwise.llm.tokens import Vocabulary
from shelfwise.runtime import Scratch
from shelfwise.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled data and drop documents scoring 0.5 or more."""
    model = toxicity.fit_toxicity(
        read(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, 0.8 similarity threshold)."""
    return near_dedup.drop_near_duplicates(
        docs, MinHash(shingle_words=5, threshold=0.8)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids, each with its ``pieces`` and ``doc_ids``."""
    return packing.pack_documents(docs, Vocabulary(spark)).selectExpr(
        "*", "pieces.doc_id doc_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is materialized as Parquet and released once the next stage's is written.
    """
    docs = read(spark, sf_dir, "documents")
    scratch = Scratch()
    for _, stage in STAGES:
        docs = scratch.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
