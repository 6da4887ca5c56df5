"""SparkSession setup for the CLI. Job results do not depend on this configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwise.sources.keyed import KEYS_PER_FILTER

# Each default applies only if the user has not set that key.
_DEFAULTS = {
    # Streaming state is not bounded by a watermark, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Longer IN lists are pushed down to Parquet as a min/max range, which skips very little data.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(KEYS_PER_FILTER),
    # Let AQE coalesce small cached batches and use shuffled hash joins when the partitions fit.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Training iterations and micro-batches repeatedly build the same plans. These settings keep their
# generated code cached, and skip the call sites and verbose plan strings Spark records per query.
_FAST_PLANNING_CONFIG = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Cluster config comes from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_FAST_PLANNING_CONFIG | (settings or {})
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULTS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
