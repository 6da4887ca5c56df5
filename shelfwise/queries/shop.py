"""Readers for the input tables in a data directory and the query inputs derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas
from shelfwise.operators import parsing, similarity
from shelfwise.operators.model import FactorModel
from shelfwise.operators.neighbours import Neighbours
from shelfwise.sources.tables import read_table
from shelfwise.sources.topics import FileTopic
from shelfwise.streaming.live import ScoringInputs


class ShopDataset:
    """A directory of input tables, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def read(self, table: schemas.Table) -> DataFrame:
        return read_table(self._spark, self._path(table), table)

    def topic(self, table: schemas.Table) -> FileTopic:
        """Return the table as a file-backed topic for streaming reads."""
        return FileTopic(self._path(table), table)

    def ratings(self) -> DataFrame:
        return self.read(schemas.RATINGS)

    def recent_lists(self) -> DataFrame:
        return self.read(schemas.RECENT_LISTS)

    def similarity_lists(self) -> DataFrame:
        return self.read(schemas.SIMILARITY_LISTS)

    def products(self) -> DataFrame:
        """Parse catalog lines into products, dropping malformed lines."""
        return parsing.load_products(self.read(schemas.PRODUCT_LINES))

    def events(self) -> DataFrame:
        """Parse rating messages into events, dropping malformed messages."""
        return parsing.parse_rating_events(self.read(schemas.RATING_MESSAGES))

    def model(self) -> FactorModel:
        return FactorModel(
            self.read(schemas.USER_FACTORS), self.read(schemas.PRODUCT_FACTORS)
        )

    def edges(self) -> DataFrame:
        return similarity.similarity_edges(self.similarity_lists())

    def neighbours(self) -> Neighbours:
        return Neighbours.from_lists(self.similarity_lists())

    def scoring_inputs(self) -> ScoringInputs:
        return ScoringInputs(self.similarity_lists(), self.ratings, self.recent_lists)

    def _path(self, table: schemas.Table) -> str:
        return f"{self._data_dir}/{table.name}.parquet"
