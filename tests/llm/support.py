"""Synthetic documents and DataFrame helpers for the tests."""

import random
from collections import Counter

import pyarrow as pa

_SYLLABLES = "ka lo mi ren to ça ü sha pe dru nos vi el qua zo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï cödé 漢字 🙂\x00!",
    "x" * 70_000,
]
# Disable AQE coalescing so that small shuffle partitions stay separate, as large ones would.
NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_text(seed, num_words=60):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def replace_random_words(text, num_replacements, seed):
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def table(spark, rows, **columns):
    rows = list(rows)
    arrays = [
        pa.array([row[n] for row in rows], dtype)
        for n, dtype in enumerate(columns.values())
    ]
    return spark.createDataFrame(pa.table(arrays, names=list(columns)))


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_labelled_docs(spark, label_column, rows):
    return table(spark, rows, doc_id=pa.int64(), **{label_column: pa.int32()})


def with_conflicting_columns(df, *names):
    """Add the columns ``row``, ``a.b`` and each of ``names``, all set to the literal ``mine``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in ("row", "a.b", *names))
    )


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def max_partition_size(df):
    return max(Counter(df.selectExpr("spark_partition_id()").collect()).values())
