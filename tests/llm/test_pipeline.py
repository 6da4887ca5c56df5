"""Tests for the pipeline on a synthetic corpus with one injected test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfwise.llm.queries import read
from shelfwise.runtime import materialize
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 30)
BOILERPLATE = generate_text("boilerplate", 55)
CLEAN_TEXTS = {
    n: generate_text(n, 100) + f" {BOILERPLATE}" * (n % 3 == 0) for n in range(150)
}
TOXIC = {n: f"{generate_text(n)} wuffgat {generate_text(-n)}" for n in range(200, 250)}
CORPUS_TEXTS = {
    **CLEAN_TEXTS,
    **TOXIC,
    -1: CLEAN_TEXTS[7],
    300: replace_random_words(CLEAN_TEXTS[8], 1, 0),
    301: f"{generate_text(301)} {QUESTION}",
    302: None,
    303: "",
    304: generate_text(304, 20_000),
}
EXPECTED_REMOVED_IDS = {
    "toxicity": set(TOXIC),
    "exact_dedup": {-1, 302},
    "near_dedup": {300},
    "decontamination": {301},
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*CLEAN_TEXTS, *TOXIC]
    table_data = {
        "documents": {
            "doc_id": [*CORPUS_TEXTS, 9],
            "text": [*CORPUS_TEXTS.values(), CORPUS_TEXTS[9]],
        },
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    for name, columns in table_data.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_filter_removes_expected_rows_and_preserves_columns(spark, tables):
    conflicting_columns = ("toxicity", "digest", "component", "n_hit")
    docs = with_conflicting_columns(
        read(spark, tables, "documents"), *conflicting_columns
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, tables))
        assert filtered_docs.dtypes == docs.dtypes
        assert set(filtered_docs.collect()) == {
            r for r in docs.collect() if r.doc_id not in EXPECTED_REMOVED_IDS[name]
        }
        docs = filtered_docs


def test_full_pipeline_packs_each_retained_document_once(spark, tables, tokenize):
    retained_ids = CORPUS_TEXTS.keys() - set().union(*EXPECTED_REMOVED_IDS.values())
    sequences = corpus_pipeline.run(spark, tables).collect()
    assert {
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    } == retained_ids
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        len(tokenize(CORPUS_TEXTS[doc_id])) + 1 for doc_id in retained_ids
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, tables, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), tables
        ).collect()
        == []
    )
