"""Shared document classifier utilities: the holdout split, training sampling and the optimiser."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import sanitize_text
from shelfwise.runtime import materialize, spread

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Maximum labelled ``documents`` and total ``text_bytes`` in a training sample."""

    documents: int
    text_bytes: int


def is_held_out(folds: int = 5) -> Column:
    """Flag one in ``folds`` documents for the test set, based only on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0


def training_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample distinct labelled texts in ascending hash order, up to ``limits``.

    Returns ``(draw, label, text)``, where ``draw`` is the text hash. Texts are never truncated.
    Labels other than 0 and 1, null IDs and empty texts are ignored. Conflicting labels for the same
    ID or text resolve to 1.
    """
    labels_df = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts_df = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled_keys_df = (
        texts_df.selectExpr("doc_id", "draw", "octet_length(text) AS size")
        .join(labels_df, "doc_id")
        .groupBy("draw")
        .agg(F.max("label").alias("label"), F.max("size").alias("size"))
        .filter(F.col("size").between(1, limits.text_bytes))
        .orderBy("draw")
        .limit(limits.documents)
        .selectExpr("draw", "label", "sum(size) OVER (ORDER BY draw) AS spent")
        .filter(F.col("spent") <= limits.text_bytes)
    )
    sample_df = (
        texts_df.join(F.broadcast(sampled_keys_df), "draw")
        .select("draw", "label", "text")
        .distinct()
    )
    return materialize(spread(sample_df, "draw", max_tasks=16))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Parameters) -> None:
        self._parameters = parameters
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }
        self._steps = 0

    def step(self, gradients: Parameters, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.99**self._steps)
            self._parameters[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
