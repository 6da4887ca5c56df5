"""Tests for the corpus queries on the sample tables."""

import re
import zlib

import pytest

from shelfwise.llm import queries
from tests.llm.support import by_id
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.exact_copies: queries.EXACT_DUPLICATES_SQL,
    queries.near_copies: queries.NEAR_DUPLICATES_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture(scope="module")
def texts(spark, sample_corpus):
    return dict(
        queries.read(spark, sample_corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_corpus, query):
    assert_matches_sql(query(spark, sample_corpus), SQL_BY_QUERY[query], sample_corpus)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_is_accurate_on_both_held_out_classes(
    spark, data_root, query, label
):
    data_dir = str(data_root / "sf0.1")
    scored_df = query(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.filter("held_out").groupBy(label).avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_license_notices_match_regex_search(spark, sample_corpus, texts):
    pattern = r"All rights reserved|under (the MIT|the Apache|the GNU|CC BY)"
    expected = [
        (n, m.start()) for n, text in texts.items() for m in re.finditer(pattern, text)
    ]
    notices = queries.license_notices(spark, sample_corpus).collect()
    assert {row.doc_id for row in notices} == texts.keys()
    actual = [(row.doc_id, row.start) for row in notices if row.license]
    assert expected and sorted(actual) == sorted(expected)


def test_shard_placements_cover_every_document(spark, sample_corpus, texts):
    placements = by_id(queries.shard_placements(spark, sample_corpus))
    assert {(row.shard, row.slot) for row in placements.values()} == {
        (index % 8, index // 8) for index in range(len(texts))
    }
    for doc_id, text in texts.items():
        content = text.encode()
        assert placements[doc_id][1:4] == (
            len(content) + 1,
            zlib.crc32(content),
            "rows",
        )


def test_packed_piece_checksums_match_token_ids(spark, sample_corpus, texts, tokenize):
    token_ids = {doc_id: [*tokenize(text), 1] for doc_id, text in texts.items()}
    pieces = queries.packed_pieces(spark, sample_corpus).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        piece_ids = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in piece_ids)
        )
