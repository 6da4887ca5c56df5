r"""Token-level chat templating for training conversations.

    <s>[SYS]Be brief.[/SYS][INST]Hello![/INST][REPLY]Hi.</s>[ROLE]tool[/ROLE]42[/TURN]

Each text is tokenized separately, and markers (special tokens) are inserted as reserved ids above
the vocabulary. As a result, no token spans a turn boundary, input text cannot inject a marker, and
the loss mask can be derived from segment lengths. A literal marker in the text is escaped with an
extra backslash after its first character (``[\INST]``), which also keeps the decoded form
unambiguous and leaves all other text unchanged.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.texts import (
    chunked_udf,
    run_positions,
    to_struct_array,
    run_offsets,
    sanitize_text,
)
from shelfwise.llm.tokens import Vocabulary
from shelfwise.operators.arrow import to_lists
from shelfwise.operators.ranking import with_global_row_number
from shelfwise.runtime import materialize

MAX_TURNS = 1024

BEGIN, NAME_END = "<s>", "[/ROLE]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[/TURN]")
_MARKER_PAIRS = [*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS]
# Marker ``i`` has the reserved id ``vocabulary.size + i``.
MARKERS = [BEGIN, NAME_END, *(marker for pair in _MARKER_PAIRS for marker in pair)]

_ESCAPABLE = "|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in MARKERS)
_ESCAPED = re.compile(rf"({_ESCAPABLE})\\")
_ANY_MARKER = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_ENCODING_CHUNK_BYTES = 4 << 20


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    learn_to_stop: bool = True,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Encode ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, parts, input_ids, loss_mask)``.

    The loss mask is true for assistant text and, with ``learn_to_stop``, for its closing marker.
    Conversations longer than ``max_turns`` are split across multiple rows and tasks, indexed by a
    zero-based ``part``; nothing is truncated.

    A null text or role is treated as empty. Rows are ordered by ``turn`` (nulls last), with ties
    broken by role and then text. Duplicate rows are kept as separate turns, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    sanitized = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    conversations = (
        _split_conversations(sanitized, max_turns)
        .groupBy("conv_id", "part", "parts")
        .agg(F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns"))
    )
    encode_udf = chunked_udf(
        partial(_encode_conversations, vocabulary, learn_to_stop),
        "input_ids array<int>, loss_mask array<boolean>",
        _ENCODING_CHUNK_BYTES,
    )
    example = encode_udf(
        F.transform("turns.text", escape), F.transform("turns.role", escape)
    )
    return conversations.select(
        "conv_id", "part", "parts", example.alias("example")
    ).select("conv_id", "part", "parts", "example.*")


def decode_examples(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the token ids and loss mask with decoded ``formatted``, ``turns`` and ``loss_text``.

    ``formatted`` is the decoded example, from which the turns are parsed. ``loss_text`` is all
    text where the loss mask is true, unescaped and without markers.
    """
    schema = "formatted string, turns array<struct<role string, text string>>, loss_text string"
    decoded = chunked_udf(partial(_decode_batch, vocabulary), schema)(
        "input_ids", "loss_mask"
    )
    decoded_cols = {name: decoded[name] for name in ("formatted", "turns", "loss_text")}
    return examples.withColumns(decoded_cols).drop("input_ids", "loss_mask")


def escape(text: Column) -> Column:
    """Escape literal markers with a backslash, adding one more to those already escaped."""
    return F.regexp_replace(text, _ESCAPABLE, r"$0\\")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a decoded example into one ``(role, text)`` pair per turn."""
    role_by_opener = {opener: role for role, (opener, _) in ROLE_MARKERS.items()}
    segments = _ANY_MARKER.split(formatted)
    return [
        (role_by_opener.get(marker) or unescape(preceding_text), unescape(text))
        for preceding_text, marker, text in zip(
            segments[::2], segments[1::2], segments[2::2]
        )
        if marker in role_by_opener or marker == NAME_END
    ]


def _split_conversations(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``parts``. Only conversations over ``max_turns`` need a global sort."""
    turn_counts = turns.groupBy(F.col("conv_id").alias("long_id")).count()
    oversized = materialize(turn_counts.filter(F.col("count") > max_turns))
    join_cond = F.expr("conv_id <=> long_id")
    unsplit_turns = turns.join(oversized, join_cond, "left_anti").selectExpr(
        "*", "0L AS part", "1L AS parts"
    )

    ordered = with_global_row_number(
        turns.join(oversized, join_cond).drop("long_id"),
        ["conv_id", *_TURN_ORDER],
        "number",
    )
    first_row_numbers = ordered.groupBy(F.col("conv_id").alias("long_id")).agg(
        F.min("number").alias("first")
    )
    split_turns = ordered.join(materialize(first_row_numbers), join_cond).selectExpr(
        *turns.columns,
        f"(number - first) DIV {max_turns} AS part",
        f"(count - 1) DIV {max_turns} + 1 AS parts",
    )
    return unsplit_turns.union(split_turns)


def _encode_conversations(
    vocabulary: Vocabulary,
    learn_to_stop: bool,
    texts: pa.ListArray,
    roles: pa.ListArray,
) -> pa.StructArray:
    """Encode a batch of conversations as token ids and loss masks.

    Each turn has six segments, some possibly empty: begin, opener, name, name end, text and closer.
    """
    flat_roles = roles.flatten()
    role_index = (
        pc.index_in(flat_roles, pa.array(list(ROLE_MARKERS)))
        .fill_null(len(ROLE_MARKERS))
        .to_numpy()
    )
    is_custom_role = role_index == len(ROLE_MARKERS)
    turn_offsets = run_offsets(texts.value_lengths().to_numpy())
    is_first_turn = np.isin(np.arange(len(role_index)), turn_offsets)
    name_ids, name_lengths = vocabulary.encode(
        pc.if_else(is_custom_role, flat_roles, "")
    )
    text_ids, text_lengths = vocabulary.encode(texts.flatten())

    ones = np.ones(len(role_index), np.int64)
    lengths = np.column_stack(
        [is_first_turn, ones, name_lengths, is_custom_role, text_lengths, ones]
    )
    offsets = run_offsets(lengths.ravel())
    begin_pos, opener_pos, name_pos, name_end_pos, text_pos, closer_pos = (
        offsets[:-1].reshape(lengths.shape).T
    )

    marker_ids = {
        marker: vocabulary.size + index for index, marker in enumerate(MARKERS)
    }
    ids = np.empty(offsets[-1], np.int32)
    ids[begin_pos[is_first_turn]] = marker_ids[BEGIN]
    ids[name_end_pos[is_custom_role]] = marker_ids[NAME_END]
    ids[opener_pos], ids[closer_pos] = np.array(
        [[marker_ids[m] for m in pair] for pair in _MARKER_PAIRS]
    )[role_index].T
    ids[run_positions(name_lengths, name_pos)] = name_ids
    ids[run_positions(text_lengths, text_pos)] = text_ids

    is_assistant = role_index == list(ROLE_MARKERS).index("assistant")
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[text_pos[is_assistant]] += 1
    mask_deltas[closer_pos[is_assistant] + learn_to_stop] -= 1
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
    example_lengths = np.diff(offsets[turn_offsets * lengths.shape[1]])
    return to_struct_array(
        input_ids=to_lists(ids, example_lengths),
        loss_mask=to_lists(mask, example_lengths),
    )


def _decode_batch(
    vocabulary: Vocabulary, examples: pa.ListArray, masks: pa.ListArray
) -> pa.StructArray:
    formatted, loss_texts = [], []
    for ids, mask in zip(
        *(column.to_numpy(zero_copy_only=False) for column in (examples, masks))
    ):
        marker_positions = np.flatnonzero(ids >= vocabulary.size)
        segments = [
            slice(pos + 1, stop)
            for pos, stop in zip(marker_positions, [*marker_positions[1:], len(ids)])
        ]
        texts = vocabulary.decode([ids[segment] for segment in segments])
        markers = [MARKERS[index] for index in ids[marker_positions] - vocabulary.size]
        formatted.append("".join(marker + text for marker, text in zip(markers, texts)))
        loss_segments = vocabulary.decode(
            [ids[segment][mask[segment]] for segment in segments]
        )
        loss_texts.append("".join(map(unescape, loss_segments)))
    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    return to_struct_array(
        formatted=pa.array(formatted),
        turns=pa.array(
            [parse_turns(example) for example in formatted], pa.list_(turn_type)
        ),
        loss_text=pa.array(loss_texts),
    )
