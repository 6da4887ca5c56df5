"""Tests comparing vectorized word splitting, hashing and tokenization with per-text results."""

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm.texts import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    HashIndex,
    TokenizedTexts,
    chunks,
    mix64,
    run_offsets,
)
from shelfwise.llm.tokens import Vocabulary

TEXT_FRAGMENTS = [
    *"aB7 \n\t.'é漢🙂\x00\x85\xa0 　",
    "  ",
    "'s",
    "<|endoftext|>",
    "abcdefgh",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXT_LISTS = st.lists(EDGE_CASE_TEXT | st.text(), min_size=1)
WORD_PATTERNS = {
    NON_WHITESPACE: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: rb"[0-9a-z\x80-\xff]+",
}


@pytest.mark.parametrize("alphabet", WORD_PATTERNS, ids=["non-blank", "alphanumeric"])
@settings(deadline=None)
@given(texts=TEXT_LISTS)
def test_words_match_regex_and_map_one_to_one_to_hashes(alphabet, texts):
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:], alphabet)
    expected = [
        re.findall(WORD_PATTERNS[alphabet], text.encode().lower()) for text in texts
    ]
    flat_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert [
        words.folded[start:end] for start, end in zip(words.starts, words.ends)
    ] == flat_words
    for values in (words.hashes(), words.numbers()):
        assert (
            len(set(zip(flat_words, values)))
            == len(set(flat_words))
            == len(set(values))
        )


@settings(deadline=None)
@given(texts=TEXT_LISTS)
def test_byte_offsets_convert_to_code_point_offsets(texts):
    words = TokenizedTexts(pa.array(texts), NON_WHITESPACE)
    expected = [
        match.start() for text in texts for match in re.finditer(r"[^ \t-\r]+", text)
    ]
    assert (
        words.texts.characters_before(words.rows(), words.starts).tolist() == expected
    )


@pytest.fixture(
    scope="module", params=[True, False], ids=["plain specials", "special tokens"]
)
def either_vocabulary(spark, request):
    return Vocabulary(spark, plain_specials=request.param), request.param


@settings(deadline=None, max_examples=300)
@given(texts=TEXT_LISTS)
def test_tokenizing_distinct_words_equals_tokenizing_texts(
    either_vocabulary, tokenize, texts
):
    vocabulary, plain_specials = either_vocabulary
    token_ids, counts = vocabulary.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, run_offsets(counts)[1:-1])]
    assert actual == [tokenize(text, plain_specials) for text in texts]


def test_lossy_vocabulary_is_rejected(spark):
    with pytest.raises(ValueError, match="lossless"):
        Vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_chunks_cover_every_row_and_stay_small():
    texts = pa.array(["x" * 5000, *[""] * 50, "y" * 300, "z"])
    slices = list(chunks(texts, 1000))
    assert [row for chunk in slices for row in range(len(texts))[chunk]] == list(
        range(len(texts))
    )
    assert (
        slices[0] == slice(0, 1)
        and max(chunk.stop - chunk.start for chunk in slices) <= 4
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_hash_index_finds_exactly_the_indexed_keys(size):
    hashes = mix64(np.arange(5000, dtype=np.uint64))
    index = HashIndex(hashes[:size])
    match_indices, key_indices = index.find(hashes)
    assert match_indices.tolist() == list(range(size))
    assert (index.keys[key_indices] == hashes[:size]).all()
