"""Tests for Arrow batch sizes and the number of Python workers per task."""

import pyarrow as pa
import pytest

from shelfwise.llm import toxicity
from shelfwise.llm.workers import BATCH_BYTES, limit_arrow_batch_size
from tests.llm.support import documents, generate_text
from tests.support import get_final_plan, session_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("chosen", [None, 1 << 20])
def test_default_batch_size_limit_applies_unless_overridden(spark, chosen):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: chosen} if chosen else {}):
        limit_arrow_batch_size(spark)
        max_bytes = max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
        )
    assert max_bytes == pytest.approx(chosen or BATCH_BYTES, rel=0.05)


def test_toxicity_sample_deduplication_computes_signatures_once(spark):
    docs = documents(
        spark, enumerate([generate_text(0), generate_text(0), generate_text(1)])
    )
    deduped_df = toxicity._deduplicate_sample(
        docs.selectExpr("doc_id AS draw", "1 AS label", "text")
    )
    assert get_final_plan(deduped_df).count("ArrowEvalPython") == 1
    assert {row.draw for row in deduped_df.collect()} == {0, 2}
