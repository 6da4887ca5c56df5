"""Explicit schemas for the tables that the jobs read and write. Schemas are never inferred."""

from __future__ import annotations

import re
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Table:
    """A table definition: name, optional lookup key and column types."""

    def __init__(
        self, name: str, lookup_key: str | None = None, /, **columns: str
    ) -> None:
        self.name = name
        self.lookup_key = lookup_key
        self.columns = columns

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select only this table's columns from ``rows`` and cast them to the declared types."""
        return rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )

    def renamed(self, name_mapping: dict[str, str]) -> Table:
        """Return a table definition with columns and nested fields renamed per ``name_mapping``."""

        def rename_fields(dtype: str) -> str:
            return re.sub(
                r"\w+(?=:)", lambda match: name_mapping.get(match[0], match[0]), dtype
            )

        columns = self.columns.items()
        return Table(
            self.name,
            **{name_mapping.get(c, c): rename_fields(dtype) for c, dtype in columns},
        )

    def of(self, spark: SparkSession, rows: list[dict[str, Any]]) -> DataFrame:
        """Create a DataFrame with this schema from a small list of rows, such as a job report."""
        schema = StructType.fromDDL(self.ddl)
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )


RECS = "array<struct<product_id: bigint, score: double>>"
VECTOR = "array<double>"

# Raw inputs.
PRODUCT_LINES = Table("product_lines", line_id="bigint", line="string")
RATING_LINES = Table("rating_lines", line_id="bigint", line="string")
APP_LOGS = Table("app_logs", log_id="bigint", arrived_at="timestamp", line="string")
RATING_MESSAGES = Table(
    "rating_messages",
    message_id="bigint",
    arrived_at="timestamp",
    message_key="string",
    payload="string",
)
RECENT_LISTS = Table(
    "recent_lists", "list_key", list_key="string", entries="array<string>"
)

# Loaded tables. A product may have multiple rows; the one with the highest line_id is current.
PRODUCTS = Table(
    "products",
    product_id="bigint",
    name="string",
    image_url="string",
    categories="string",
    tags="string",
    line_id="bigint",
)
RATINGS = Table(
    "ratings",
    "user_id",
    user_id="bigint",
    product_id="bigint",
    score="double",
    ts="bigint",
)
RATED_PRODUCTS = Table(
    "rated_products", "user_id", user_id="bigint", product_id="bigint"
)
RATINGS_BY_PRODUCT = Table("ratings_by_product", **RATINGS.columns)
RATINGS_BY_MONTH = Table("ratings_by_month", **RATINGS.columns, year_month="int")
MERGED_RATINGS = Table("merged_ratings", "user_id", **RATINGS.columns, origin="string")
SPLIT_RATINGS = Table("split_ratings", **RATINGS.columns, split_name="string")
RATING_EVENTS = Table("rating_events", message_id="bigint", **RATINGS.columns)
HISTORY = Table(
    "history", user_id="bigint", position="int", product_id="bigint", score="double"
)
RECENT_RATINGS = Table("recent_ratings", **HISTORY.columns, ts="bigint")
QUARANTINE = Table(
    "quarantine", source="string", record_id="bigint", reason="string", raw="string"
)

# Statistics. The totals are additive, and the three rankings are derived from them.
MONTHLY_TOTALS = Table(
    "monthly_totals",
    product_id="bigint",
    year_month="int",
    rating_count="bigint",
    score_count="bigint",
    score_sum="double",
)
POPULAR_PRODUCTS = Table("popular_products", product_id="bigint", rating_count="bigint")
MONTHLY_POPULAR_PRODUCTS = Table(
    "monthly_popular_products",
    product_id="bigint",
    rating_count="bigint",
    year_month="int",
)
AVERAGE_SCORES = Table("average_scores", product_id="bigint", avg_score="double")

# Matrix factorization model and hyperparameter tuning.
USER_FACTORS = Table("user_factors", user_id="bigint", features=VECTOR)
PRODUCT_FACTORS = Table("product_factors", product_id="bigint", features=VECTOR)
PREDICTIONS = Table("predictions", **RATINGS.columns, prediction="double")
TRIALS = Table(
    "trials",
    trial="int",
    model_rank="int",
    reg_param="double",
    test_rows="bigint",
    rmse="double",
    baseline_rmse="double",
)
LEARNING_CURVE = Table(
    "learning_curve", sweep="int", loss="double", train_rmse="double"
)

# Recommendation lists.
USER_RECS = Table("user_recs", user_id="bigint", recs=RECS)
SIMILARITY_LISTS = Table("similarity_lists", product_id="bigint", recs=RECS)
SIMILARITY_CHANGES = Table(
    "similarity_changes",
    product_id="bigint",
    similar_id="bigint",
    change_type="string",
    old_similarity="double",
    new_similarity="double",
)
LIVE_RECS = Table("live_recs", user_id="bigint", recs=RECS)
LIST_CHANGES = Table(
    "list_changes",
    delivery="int",
    user_id="bigint",
    message_id="bigint",
    change_type="string",
    recs=RECS,
)
SERVED_RECS = Table(
    "served_recs",
    user_id="bigint",
    source="string",
    recs="array<struct<product_id: bigint, score: double, name: string, image_url: string>>",
)
