"""Latent factor model that predicts a score as the dot product of user and product vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwise.functions import numbers
from shelfwise.operators.joins import skew_join


@dataclass(frozen=True)
class FactorModel:
    """Factor tables with columns ``(user_id, features)`` and ``(product_id, features)``."""

    user_factors: DataFrame
    product_factors: DataFrame

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``user_vector`` and ``product_vector`` onto user-product pairs."""
        users = self.user_factors.selectExpr("user_id", "features AS user_vector")
        products = self.product_factors.selectExpr(
            "product_id", "features AS product_vector"
        )
        return skew_join(
            skew_join(pairs, users, ["user_id"], how), products, ["product_id"], how
        )

    def predict(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add an unclipped ``prediction``. Unknown ids are dropped, or null if ``keep_unknown``."""
        return self.with_vectors(pairs, "left" if keep_unknown else "inner").selectExpr(
            "* EXCEPT (user_vector, product_vector)",
            f"{numbers.dot('user_vector', 'product_vector')} AS prediction",
        )


def positive_predictions(predictions: DataFrame, above: float = 0.0) -> DataFrame:
    """Keep predictions strictly above a threshold, excluding NaN, which Spark treats as largest."""
    return predictions.filter(
        f"prediction > {numbers.double_literal(above)} AND NOT isnan(prediction)"
    )


def union_by_kind(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union user and product rows into one table keyed by ``kind`` and ``id``."""
    user_rows, product_rows = (
        df.selectExpr(f"'{kind}' AS kind", f"{kind}_id AS id", f"* EXCEPT ({kind}_id)")
        for kind, df in (("user", users), ("product", products))
    )
    return user_rows.unionByName(product_rows, allowMissingColumns=True)
