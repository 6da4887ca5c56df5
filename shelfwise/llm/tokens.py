"""Encode text to token ids and decode it using a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from shelfwise.llm.texts import SPACE, TextBuffer, chunks, run_offsets
from shelfwise.llm.workers import release_memory
from shelfwise.operators.arrow import to_lists

DEFAULT_FILE = "byte_bpe_50k.json"

_WORDS_PER_STRING = 32
_BYTES_PER_CALL = 1 << 14
# UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class Vocabulary:
    """A ``tokenizers`` vocabulary, loaded on the driver and broadcast to the executors.

    ``path`` defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory. If
    ``plain_specials`` is true, special token strings are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, plain_specials: bool = True
    ) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        tokenizer = Tokenizer.from_file(path)
        splitter = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(splitter, pre_tokenizers.ByteLevel) and splitter.use_regex
        )
        if (
            tokenizer.normalizer is not None
            or not is_byte_level
            or splitter.add_prefix_space
        ):
            raise ValueError(f"{path} is not a lossless byte-level vocabulary")
        tokenizer.no_padding()
        tokenizer.no_truncation()

        token_to_id = tokenizer.get_vocab()
        self.size = max(token_to_id.values()) + 1
        token_lengths = np.zeros(self.size, np.int32)
        token_lengths[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._begins_word = np.ones(256, bool)
        self._begins_word[_WHITESPACE_LEAD_BYTES] = False
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            content_bytes = token.content.encode()
            token_lengths[token_id] = len(content_bytes)
            self._begins_word[content_bytes[0]] = False
        self._plain_specials = plain_specials
        self._shared = spark.sparkContext.broadcast((tokenizer, token_lengths))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text.

        Tokens never span the boundary at a word's leading space, so each distinct word is tokenized
        only once. This produces the same ids in a fraction of the time.
        """
        if not len(TextBuffer(column).data):
            return np.zeros(0, np.int32), np.zeros(len(column), np.int32)
        words, word_offsets = zip(
            *(self._split(TextBuffer(column[rows])) for rows in chunks(column))
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        del words
        release_memory()
        word_tokens = self._encode_words(TextBuffer(dict_encoded.dictionary))

        ids, counts, start = [], [], 0
        for offsets in word_offsets:
            chunk_tokens = word_tokens.take(
                dict_encoded.indices[start : start + offsets[-1]]
            )
            ids.append(np.array(chunk_tokens.values))
            counts.append(np.diff(chunk_tokens.offsets.to_numpy()[offsets]))
            start += offsets[-1]
        return np.concatenate(ids), np.concatenate(counts)

    def decode(self, segments: list[np.ndarray]) -> list[str]:
        """Decode each array of token ids to a string."""
        ids = [segment.tolist() for segment in segments]
        return self._tokenizer().decode_batch(ids, skip_special_tokens=False)

    def _split(self, texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Return the words, each with its leading space, and the word offsets of the texts."""
        words, bounds = texts.cut(np.flatnonzero(self._is_word_break(texts)))
        return words, bounds.searchsorted(texts.offsets)

    def _encode_words(self, words: TextBuffer) -> pa.ListArray:
        """Tokenize concatenated words, then recover word boundaries from token byte lengths."""
        starts = words.offsets[:-1]
        is_string_start = ~self._is_word_break(words)[starts]
        is_string_start[::_WORDS_PER_STRING] = True
        bounds = np.append(starts[is_string_start], len(words.data))
        strings = words.between(bounds)

        tokenizer = self._tokenizer()
        id_buffer = array("i")
        for rows in chunks(strings, _BYTES_PER_CALL):
            batch = strings[rows].to_pylist()
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                id_buffer.fromlist(encoding.ids)
        ids = np.array(id_buffer, np.int32)
        token_starts = run_offsets(self._shared.value[1][ids])
        return to_lists(ids, np.diff(token_starts.searchsorted(words.offsets)))

    def _is_word_break(self, texts: TextBuffer) -> np.ndarray:
        is_break = (texts.data == SPACE) & np.roll(self._begins_word[texts.data], -1)
        is_break[texts.offsets[texts.offsets > 0] - 1] = False
        return is_break

    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core to this task, but the library uses all cores by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._shared.value[0]
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer
