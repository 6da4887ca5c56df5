"""NumPy utilities for text columns within a task: chunking, word tokenization and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfwise.llm.workers import limit_arrow_batch_size, release_memory

CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 256
SPACE = ord(" ")

# Translation tables for ``bytes.translate`` that lowercase A-Z and map separators to spaces.
_BYTES = [bytes([value]) for value in range(256)]
NON_WHITESPACE = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
ALPHANUMERIC = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def chunked_udf(
    kernel: Callable[..., pa.Array],
    return_type: DataType | str,
    size: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that processes each batch in chunks.

    Each chunk holds about ``size`` bytes of the first column, so working memory scales with the
    longest text rather than with Spark's batch size.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        parts = [
            kernel(*(column[rows] for column in columns))
            for rows in chunks(columns[0], size)
        ]
        release_memory()
        return pa.concat_arrays(parts)

    return F.arrow_udf(apply, return_type)


def apply_text_kernel(
    docs: DataFrame, kernel: Callable[..., pa.Array], fields: str
) -> DataFrame:
    """Apply ``kernel`` to the text column and add its output ``fields`` to ``docs``.

    Only the text column is sent to Python. If a plan both filters on a field and returns one, Spark
    runs the kernel twice, in two workers. A plain ``explode`` implies such a filter.
    """
    limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(fields)
    result = chunked_udf(kernel, schema)(sanitize_text())
    return docs.withColumns({name: result[name] for name in schema.names})


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices of about ``size`` bytes each."""
    cumulative_bytes = _byte_offsets(column)[:-1] + ROW_BYTES * np.arange(len(column))
    starts = np.flatnonzero(np.diff(cumulative_bytes // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def _byte_offsets(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _byte_offsets(column.values)[column.offsets.to_numpy()]
    if pa.types.is_primitive(column.type):
        return column.type.byte_width * np.arange(len(column) + 1)
    return TextBuffer(column).offsets


def replace_unicode_punctuation(column: pa.Array) -> pa.Array:
    """Replace non-ASCII quotes, dashes, whitespace and other punctuation with one space each."""
    pattern = (
        r"[\x{a0}-\x{a9}\x{ab}-\x{b1}\x{bb}\x{bf}\x{2000}-\x{206f}\x{3000}-\x{3003}]"
    )
    return pc.replace_substring_regex(column, pattern, " ")


class TextBuffer:
    """The UTF-8 ``data`` of a column without nulls; text ``i`` starts at ``offsets[i]``."""

    def __init__(self, column: pa.Array) -> None:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def cut(self, positions: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split at text boundaries and byte ``positions``; return non-empty segments and bounds."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[positions] = is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return self.between(bounds), bounds

    def between(self, bounds: np.ndarray) -> pa.Array:
        """Return a zero-copy array of the strings between consecutive byte offsets."""
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)

    def characters_before(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to code point offsets within their ``rows``."""
        if not len(rows):
            return np.zeros(np.shape(positions), np.int64)
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[rows]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(starts)
        return positions - starts - n_continuations


class TokenizedTexts:
    """A text column normalised and split into words using a byte translation table.

    Word ``w`` is ``folded[starts[w]:ends[w]]``, and ``offsets[i]`` is the first word of text ``i``.
    """

    def __init__(self, column: pa.Array, translation_table: bytes) -> None:
        self.texts = TextBuffer(column)
        self.folded = self.texts.data.tobytes().translate(translation_table) + b" " * 8
        size = len(self.texts.data) + 1
        in_word = np.frombuffer(self.folded, np.uint8, size) != SPACE
        prev_in_word = np.roll(in_word, 1)
        continues_word = in_word & prev_in_word
        continues_word[self.texts.offsets] = False
        self.starts = np.flatnonzero(in_word ^ continues_word)
        self.ends = np.flatnonzero(prev_in_word ^ continues_word)
        self.offsets = self.starts.searchsorted(self.texts.offsets)
        self.counts = np.diff(self.offsets)
        self._eight_bytes = np.ndarray(size, "<u8", self.folded, strides=1)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the row index of each word."""
        return run_ids(self.counts)

    def left_in_text(self) -> np.ndarray:
        """For each word, return the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based integer ids."""
        offsets = pa.py_buffer(run_offsets(self.ends - self.starts))
        data = pa.py_buffer(self.folded.replace(b" ", b""))
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the normalised words in ``[start, stop)``, which must belong to the same text."""
        return self.folded[self.starts[start] : self.ends[stop - 1]].split()

    def hashes(
        self, indices: np.ndarray | slice = slice(None), stem_bytes: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each selected word, or of its first ``stem_bytes`` bytes."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - starts
        if stem_bytes:
            lengths = np.minimum(lengths, stem_bytes)
        hashes = self._hash_eight(starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            tail_blocks = (lengths[long_words] - 1) // 8
            word = np.repeat(long_words, tail_blocks)
            offset = 8 * (run_positions(tail_blocks) + 1)
            tail_hashes = self._hash_eight(
                starts[word] + offset, lengths[word] - offset
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, run_offsets(tail_blocks)[:-1]
            )
        return hashes + np.uint64(stem_bytes)

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at the end of a text."""
        hashes = self.hashes()
        remaining = self.left_in_text()
        shingles = hashes.copy()
        for step in range(1, width):
            shingles *= _GOLDEN_GAMMA
            shingles[:-step] += hashes[step:] * (remaining[:-step] > step)
        return mix64(shingles)

    def _hash_eight(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(blocks + remaining.astype(np.uint64) * _GOLDEN_GAMMA)


class HashIndex:
    """A static index of 64-bit hashes. A prefilter on their top bits rejects most non-members."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(keys)
        bits = (64 * len(self.keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._possible = np.zeros(1 << bits, bool)
        self._possible[self.keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``hashes`` and their positions in the sorted ``keys``."""
        candidates = np.flatnonzero(
            self._possible[(hashes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            self.keys.searchsorted(hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[positions] == hashes[candidates]
        return candidates[is_match], positions[is_match]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_positions(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Return each element's position within its run, offset by ``starts``."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
