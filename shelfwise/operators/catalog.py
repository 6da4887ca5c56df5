"""Deduplicate the product catalog and look up product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.functions import text
from shelfwise.operators.joins import skew_join
from shelfwise.operators.ranking import first_per_key


def get_latest_listings(products: DataFrame) -> DataFrame:
    """Deduplicate products, keeping each one's last line in the catalog file."""
    return first_per_key(products, ["product_id"], "line_id DESC")


def with_product_details(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the display columns ``name`` and ``image_url``, null for products not in the catalog."""
    details = get_latest_listings(products).select("product_id", "name", "image_url")
    return skew_join(df, details, ["product_id"], "left")


def product_categories(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct, non-empty category in its latest listing."""
    categories_expr = (
        f"transform({text.split('categories', '|')}, piece -> {text.trim('piece')})"
    )
    return get_latest_listings(products).selectExpr(
        "product_id",
        f"explode(array_distinct(array_remove({categories_expr}, ''))) AS category",
    )
