"""Benchmark decontamination using word-level Wu-Manber multi-pattern search (1994).

The patterns are all sliding windows of words (n-grams) in the benchmark items. At each position,
the search hashes the last block of words in the candidate window. A shift table gives the distance
it can skip without missing a match, so most words are never hashed. When the shift is zero, the
suffix and prefix block hashes select a bucket of patterns, which is checked for an exact match.

The patterns are broadcast, so the corpus is never shuffled. A benchmark too large for one
broadcast is split into blocks, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    chunked_udf,
    mix64,
    run_positions,
    to_struct_array,
    run_offsets,
    sanitize_text,
)
from shelfwise.llm.workers import limit_arrow_batch_size
from shelfwise.operators.arrow import to_lists
from shelfwise.runtime import Scratch, materialize

WINDOW_WORDS = 10
BLOCK_BYTES = 128 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PASSAGES_SCHEMA = "array<struct<first_word long, n_words long, start long, end long>>"
_RESULT_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, passages {_PASSAGES_SCHEMA}"
)
_INDEX_BYTES_PER_WINDOW = 64
# The vectorized search scans a chunk with many cursors, starting this many words apart.
_LANE_WORDS = 128


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, sorted ``item_ids`` and matched ``passages`` to ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A pattern
    is ``window`` consecutive words of a ``benchmark`` row ``(item_id, text)``, or the whole text if
    it is shorter. Every word within a match is a hit. A passage is a maximal run of hits, spanning
    the code points ``[start, end)``. Each broadcast is limited to roughly ``block_bytes``.

    Null and empty texts have no words. A null ``item_id`` produces hits but is not listed, and
    duplicate IDs are listed once. Each document row is searched independently, existing columns
    with the output names are overwritten, and either input may be empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    defaults = {
        "item_ids": F.array().cast("array<string>"),
        "passages": F.array().cast(_PASSAGES_SCHEMA),
    }
    result_df = docs.withColumns(defaults)
    scratch = Scratch()
    for block_index, patterns in enumerate(
        _broadcast_pattern_blocks(benchmark, window, block_bytes)
    ):
        if block_index:
            result_df = scratch.advance(result_df)
        matches = chunked_udf(partial(_search_chunk, patterns), _RESULT_SCHEMA)(
            sanitize_text(), "passages"
        )
        result_df = result_df.withColumns(
            {name: matches[name] for name in ("n_words", "n_hit", "passages")}
            | {"item_ids": F.sort_array(F.array_union("item_ids", matches["item_ids"]))}
        )
    return result_df


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark match, with all columns unchanged."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    return (
        find_contamination(packed_df, benchmark, window)
        .filter("n_hit = 0")
        .select("row.*")
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return distinct ``(item_id, n_words, phrase)`` rows, with words joined by single spaces."""
    if window < 1:
        raise ValueError("a window has at least one word")
    lowercase_text = F.translate(sanitize_text(), ascii_uppercase, ascii_lowercase)
    items_df = benchmark.select(
        F.col("item_id").cast("string"),
        F.regexp_extract_all(lowercase_text, F.lit(_WORD), 0).alias("words"),
    )
    starts_expr = f"sequence(1, greatest(size(words) - {window} + 1, 1))"
    phrases_expr = f"transform({starts_expr}, first -> array_join(slice(words, first, {window}), ' '))"
    windows_df = items_df.selectExpr(
        "item_id", f"least(size(words), {window}) AS n_words", phrases_expr
    )
    return (
        windows_df.toDF("item_id", "n_words", "phrases")
        .selectExpr("item_id", "n_words", "explode_outer(phrases) AS phrase")
        .filter("phrase <> ''")
        .distinct()
    )


def _broadcast_pattern_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield one or more broadcasts of search tables that together cover every window."""
    windows_df = materialize(benchmark_windows(benchmark, window))
    size_expr = (
        f"sum(octet_length(concat_ws('', item_id, phrase)) + {_INDEX_BYTES_PER_WINDOW})"
    )
    num_blocks = math.ceil(
        (windows_df.selectExpr(size_expr).first()[0] or 1) / block_bytes
    )
    for block_index in range(num_blocks):
        phrases = (
            windows_df.filter(
                f"pmod(xxhash64(item_id, phrase), {num_blocks}) = {block_index}"
            )
            .groupBy("n_words", "phrase")
            .agg(F.collect_list("item_id").alias("item_ids"))
            .toArrow()
        )
        # Build separate tables per length, because one short pattern would limit every shift.
        lengths = phrases["n_words"].unique().to_pylist()
        tables = [
            build_search_tables(phrases.filter(pc.field("n_words") == n), n)
            for n in lengths
        ]
        yield benchmark.sparkSession.sparkContext.broadcast(tables)


def build_search_tables(windows: pa.Table, length: int) -> SimpleNamespace:
    """Build the shift table and buckets for distinct phrases of ``length`` words, as plain data."""
    windows = windows.sort_by("phrase")
    phrases = windows["phrase"].combine_chunks()
    words = TokenizedTexts(phrases, ALPHANUMERIC)
    block_size = min(3, (length + 1) // 2)
    last_words = words.offsets[1:] - 1

    max_shift = min(length - block_size + 1, 255)
    shifts = np.full(1 << (16 * len(phrases)).bit_length(), max_shift, np.uint8)
    for shift in reversed(range(max_shift)):
        shifts[
            _slot_indices(_block_hashes(words, last_words - shift, block_size), shifts)
        ] = shift

    bucket_keys = _bucket_keys(words, last_words, length, block_size)
    order = np.argsort(bucket_keys, kind="stable")
    return SimpleNamespace(
        length=length,
        block=block_size,
        shifts=shifts,
        buckets=bucket_keys[order],
        phrases=phrases.take(order).cast(pa.large_binary()),
        item_ids=windows["item_ids"].combine_chunks().take(order),
    )


def find_candidate_ends(words: TokenizedTexts, tables: SimpleNamespace) -> np.ndarray:
    """Return the word positions where the shift table indicates that a match may end."""
    cursors = np.arange(tables.length - 1, len(words), _LANE_WORDS)
    limits = np.minimum(cursors + _LANE_WORDS, len(words))
    candidate_ends = [cursors[:0]]
    while len(cursors):
        shift = tables.shifts[
            _slot_indices(_block_hashes(words, cursors, tables.block), tables.shifts)
        ]
        candidate_ends.append(cursors[shift == 0])
        cursors = cursors + np.maximum(shift, 1)
        cursors, limits = cursors[cursors < limits], limits[cursors < limits]
    return np.concatenate(candidate_ends)


def _find_occurrences(
    words: TokenizedTexts, tables: SimpleNamespace
) -> Iterator[tuple[int, int, int]]:
    """Yield the row index, first word position and pattern index of each match."""
    ends = find_candidate_ends(words, tables)
    starts = ends - tables.length + 1
    rows = words.offsets.searchsorted(ends, "right") - 1
    bucket_keys = _bucket_keys(words, ends, tables.length, tables.block)
    low, high = (
        tables.buckets.searchsorted(bucket_keys, side) for side in ("left", "right")
    )
    candidates = np.stack([rows, starts, low, high], 1)[
        (low < high) & (starts >= words.offsets[rows])
    ]
    for row, start, low, high in candidates.tolist():
        phrase = b" ".join(words.spelled(start, start + tables.length))
        pattern_index = bisect_left(
            tables.phrases, phrase, low, high - 1, key=lambda p: p.as_py()
        )
        if tables.phrases[pattern_index].as_py() == phrase:
            yield row, start, pattern_index


def _search_chunk(
    patterns: Broadcast, texts: pa.Array, earlier: pa.ListArray
) -> pa.StructArray:
    """Search one chunk and merge the hits with passages matched by earlier pattern blocks."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    is_hit = np.zeros(len(words) + 1, bool)
    previous_passages = earlier.flatten()
    text_offsets = np.repeat(words.offsets[:-1], earlier.value_lengths().to_numpy())
    previous_starts = text_offsets + previous_passages.field("first_word").to_numpy()
    is_hit[
        run_positions(previous_passages.field("n_words").to_numpy(), previous_starts)
    ] = True

    item_ids = [set() for _ in range(len(texts))]
    for tables in patterns.value:
        matches = set()
        for row, first, pattern_index in _find_occurrences(words, tables):
            is_hit[first : first + tables.length] = True
            matches.add((row, pattern_index))
        for row, pattern_index in matches:
            item_ids[row].update(tables.item_ids[pattern_index].as_py())

    follows_hit = np.roll(is_hit, 1)
    is_continuation = is_hit & follows_hit
    is_continuation[words.offsets] = False
    first = np.flatnonzero(is_hit ^ is_continuation)
    stop = np.flatnonzero(follows_hit ^ is_continuation)
    rows = words.offsets.searchsorted(first, "right") - 1
    passage_offsets = first.searchsorted(words.offsets)
    start, end = words.texts.characters_before(
        rows, [words.starts[first], words.ends[stop - 1]]
    )
    passages = to_struct_array(
        first_word=first - words.offsets[rows],
        n_words=stop - first,
        start=start,
        end=end,
    )
    return to_struct_array(
        n_words=words.counts,
        n_hit=np.diff(run_offsets(stop - first)[passage_offsets]),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
        passages=to_lists(passages, np.diff(passage_offsets)),
    )


def _block_hashes(
    words: TokenizedTexts, last_words: np.ndarray, block_size: int
) -> np.ndarray:
    hashes = words.hashes(
        (last_words[:, None] - np.arange(block_size)).ravel()
    ).reshape(-1, block_size)
    return mix64(hashes @ np.arange(1, 2 * block_size, 2, dtype=np.uint64))


def _slot_indices(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _bucket_keys(
    words: TokenizedTexts, last_words: np.ndarray, length: int, block_size: int
) -> np.ndarray:
    """Pack each window's suffix hash (high 32 bits) and prefix hash (low 32 bits) into one key."""
    suffix = _block_hashes(words, last_words, block_size)
    prefix = _block_hashes(words, last_words - length + block_size, block_size)
    return suffix << np.uint64(32) | prefix >> np.uint64(32)
