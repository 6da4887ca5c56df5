"""License notice detection using conditional compression.

Text spans that share word trigrams (anchors) with any template are candidate blocks. Each block is
compressed once without a dictionary and once with each template as a raw zstandard dictionary: the
more bytes saved, the more of the block the template covers. The top templates are aligned with the
block word by word, and the exact diff confirms at most one. Alignment catches changes that barely
affect compressed size, such as version 2 versus version 3 or an inserted "not".
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from difflib import SequenceMatcher
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfwise.llm.license_templates import TEMPLATES, Template
from shelfwise.llm.texts import (
    ALPHANUMERIC,
    HashIndex,
    TokenizedTexts,
    replace_unicode_punctuation,
    to_struct_array,
    apply_text_kernel,
)
from shelfwise.operators.arrow import to_lists

MAX_DIFFERENCE = 0.25
MAX_CANDIDATES = 5

_NOTICE_SCHEMA = """struct<
    license string, start long, end long, saved_bytes long,
    exact boolean, missing array<string>, added array<string>
>"""
_ANCHOR_WORDS = 3
# Maximum gap between anchors in one block, and the padding on each side of a block.
_GAP_WORDS, _MARGIN_WORDS = 24, 3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    max_difference: float = MAX_DIFFERENCE,
    winners: int = MAX_CANDIDATES,
) -> DataFrame:
    """Add ``notices`` to ``docs``: the ordered, non-overlapping license notices in each full text.

    A notice spans the code points ``[start, end)``. It lists the ``missing`` and ``added`` words
    relative to the template, and is ``exact`` if there are none. Case, punctuation and line breaks
    are ignored. ``max_difference`` is the maximum fraction of a template's words that may change.
    The top ``winners`` templates by bytes saved are aligned, including ties at the cutoff.
    Alignment ties are broken by fewest changes, then by template order.

    Null and empty texts have no notices. Each row is scanned independently, an existing
    ``notices`` column is overwritten, and empty input gives empty output.
    """
    scanner = _Scanner(templates, max_difference, winners)
    return apply_text_kernel(docs, scanner.scan, f"notices array<{_NOTICE_SCHEMA}>")


@dataclass(frozen=True)
class _Match:
    """An alignment of a template with the word range ``[first, stop)``."""

    license: str
    first: int
    stop: int
    saved_bytes: int
    equal_words: int
    changed_words: int
    missing: list[str]
    added: list[str]

    def moved(self, offset: int) -> _Match:
        return replace(self, first=self.first + offset, stop=self.stop + offset)


class _Scanner:
    def __init__(
        self, templates: Sequence[Template], max_difference: float, winners: int
    ) -> None:
        texts = pa.array([template.text for template in templates], pa.string())
        words = TokenizedTexts(replace_unicode_punctuation(texts), ALPHANUMERIC)
        if not templates or words.counts.min() < _ANCHOR_WORDS:
            raise ValueError(
                f"templates of at least {_ANCHOR_WORDS} words each are needed"
            )
        self._licenses = [template.license for template in templates]
        self._wordings = [
            words.spelled(*span) for span in zip(words.offsets, words.offsets[1:])
        ]
        is_full_shingle = words.left_in_text() >= _ANCHOR_WORDS
        self._anchors = HashIndex(words.shingles(_ANCHOR_WORDS)[is_full_shingle])
        self._longest_notice = int(words.counts.max() * (1 + max_difference))
        self._max_difference = max_difference
        self._winners = winners
        self._notice_type = to_arrow_type(DataType.fromDDL(_NOTICE_SCHEMA))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(replace_unicode_punctuation(texts), ALPHANUMERIC)
        matches = [
            (row, match.moved(first))
            for row, first, stop in self._candidate_blocks(words)
            for match in self._matches_in_block(words.spelled(first, stop))
        ]
        rows = np.array([row for row, _ in matches], np.int64)
        byte_spans = [
            (words.starts[match.first], words.ends[match.stop - 1])
            for _, match in matches
        ]
        char_spans = words.texts.characters_before(
            rows, np.reshape(byte_spans, (-1, 2)).T
        ).T.tolist()
        notices = [
            vars(match) | {"start": start, "end": end, "exact": not match.changed_words}
            for (_, match), (start, end) in zip(matches, char_spans)
        ]
        counts = np.bincount(rows, minlength=len(texts))
        return to_struct_array(
            notices=to_lists(pa.array(notices, self._notice_type), counts)
        )

    def _candidate_blocks(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int]]:
        anchors, _ = self._anchors.find(words.shingles(_ANCHOR_WORDS))
        rows = words.offsets.searchsorted(anchors, "right") - 1
        is_start = (np.diff(rows, prepend=-1) > 0) | (
            np.diff(anchors, prepend=0) > _GAP_WORDS
        )
        is_end = np.roll(is_start, -1)
        rows = rows[is_start]
        starts = np.maximum(anchors[is_start] - _MARGIN_WORDS, words.offsets[rows])
        stops = np.minimum(
            anchors[is_end] + _ANCHOR_WORDS + _MARGIN_WORDS, words.offsets[rows + 1]
        )
        return zip(rows.tolist(), starts.tolist(), stops.tolist())

    def _matches_in_block(self, block: list[bytes]) -> Iterator[_Match]:
        """Scan a block in overlapping windows to keep the runtime linear in its length."""
        position, max_words = 0, self._longest_notice
        while position < len(block):
            is_last = position + 2 * max_words >= len(block)
            matches = self._matches(block[position : position + 2 * max_words])
            complete = [
                match for match in matches if is_last or match.first < max_words
            ]
            yield from (match.moved(position) for match in complete)
            position += (
                2 * max_words
                if is_last
                else max([max_words, *(match.stop for match in complete)])
            )

    def _matches(self, block: list[bytes]) -> list[_Match]:
        """Find the best match, recurse on both sides of it and return all matches in order."""
        if len(block) < _ANCHOR_WORDS:
            return []
        alignments = (
            self._align(index, block, saved_bytes)
            for index, saved_bytes in self._rank(block)
        )
        valid_matches = [match for match in alignments if match]
        if not valid_matches:
            return []
        best = max(
            valid_matches,
            key=lambda m: (m.equal_words - m.changed_words, -m.changed_words),
        )
        right_matches = [
            match.moved(best.stop) for match in self._matches(block[best.stop :])
        ]
        return [*self._matches(block[: best.first]), best, *right_matches]

    def _rank(self, block: list[bytes]) -> list[tuple[int, int]]:
        """Return the index and bytes saved for each of the top templates, in template order."""
        text = b" ".join(block)
        baseline_size, *conditional_sizes = (
            len(compressor.compress(text)) for compressor in self._compressors
        )
        savings = [baseline_size - size for size in conditional_sizes]
        cutoff = sorted(savings, reverse=True)[: self._winners][-1]
        return [
            (index, saved_bytes)
            for index, saved_bytes in enumerate(savings)
            if saved_bytes >= cutoff
        ]

    def _align(
        self, template_index: int, block: list[bytes], saved_bytes: int
    ) -> _Match | None:
        template_words = self._wordings[template_index]
        runs = SequenceMatcher(
            None, template_words, block, autojunk=False
        ).get_matching_blocks()[:-1]
        # Trim isolated matches at either end, which would add more edits than they save.
        while (
            len(runs) > 1
            and runs[1].b - runs[0].b - runs[0].size > runs[1].a - runs[0].a
        ):
            del runs[0]
        while (
            len(runs) > 1
            and runs[-1].b - runs[-2].b > runs[-1].a - runs[-2].a + runs[-1].size
        ):
            del runs[-1]
        if not runs:
            return None
        first = runs[0].b
        stop = runs[-1].b + runs[-1].size
        gaps, template_pos, block_pos = [], 0, first
        for a, b, size in [*runs, (len(template_words), stop, 0)]:
            gaps.append((template_words[template_pos:a], block[block_pos:b]))
            template_pos, block_pos = a + size, b + size
        num_changed = sum(max(len(missing), len(added)) for missing, added in gaps)
        if num_changed > self._max_difference * len(template_words):
            return None
        missing, added = (
            [b" ".join(run).decode() for run in side if run] for side in zip(*gaps)
        )
        num_equal = sum(run.size for run in runs)
        return _Match(
            self._licenses[template_index],
            first,
            stop,
            saved_bytes,
            num_equal,
            num_changed,
            missing,
            added,
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """Build one compressor without a dictionary and one per template.

        Compressors cannot be pickled, so each task creates them lazily.
        """
        contents = [b" %b " % b" ".join(words) for words in self._wordings]
        dict_type = zstandard.DICT_TYPE_RAWCONTENT
        dictionaries = [
            zstandard.ZstdCompressionDict(content, dict_type) for content in contents
        ]
        return [
            zstandard.ZstdCompressor(6, dictionary)
            for dictionary in [None, *dictionaries]
        ]
