"""Parse raw lines and messages into typed rows, for both batch and streaming inputs.

The parsers keep every record and add its typed fields and a ``reason``, which is null for valid
records. ``select_valid_records`` and ``select_malformed_records`` then split the result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text
from shelfwise.schemas import PRODUCTS, RATING_EVENTS, RATINGS, Table
from shelfwise.settings import MESSAGE_KEY, RATING_MARKER


class _Field(NamedTuple):
    index: int
    convert: Callable[[str], str]


# Fields to extract, by position. A product line's category ids and item code are unused.
_PRODUCT_FIELDS = {
    "product_id": _Field(0, text.integer),
    "name": _Field(1, text.trim),
    "image_url": _Field(4, text.trim),
    "categories": _Field(5, text.trim),
    "tags": _Field(6, text.trim),
}
_RATING_FIELDS = {
    "user_id": _Field(0, text.integer),
    "product_id": _Field(1, text.integer),
    "score": _Field(2, text.number),
    "ts": _Field(3, text.epoch_seconds),
}
_CACHE_ENTRY_FIELDS = {
    "product_id": _Field(0, text.integer),
    "score": _Field(1, text.number),
}


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as ``id^name^category ids^item code^image url^categories^tags``."""
    return _parse(lines, "line", "^", _PRODUCT_FIELDS)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as ``user,product,score,seconds``."""
    return _parse(lines, "line", ",", _RATING_FIELDS)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` as ``user|product|score|seconds``."""
    return _parse(messages, "payload", "|", _RATING_FIELDS)


def parse_cache_entries(entries: DataFrame) -> DataFrame:
    """Parse ``entry`` as ``product:score``."""
    return _parse(entries, "entry", ":", _CACHE_ENTRY_FIELDS)


def _parse(
    records: DataFrame, column: str, separator: str, fields: dict[str, _Field]
) -> DataFrame:
    min_fields = max(field.index for field in fields.values()) + 1
    field_exprs = ", ".join(
        f"{convert(f'get(_parts, {index})')} AS {name}"
        for name, (index, convert) in fields.items()
    )
    null_checks = " ".join(f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in fields)
    reason_expr = f"""
        CASE WHEN {column} IS NULL THEN 'null_text'
             WHEN _width < {min_fields} THEN 'too_few_fields'
             {null_checks}
        END"""
    # A generator blocks predicate pushdown. Without ``inline``, each downstream filter on a
    # field would be rewritten to split and convert the text again.
    return (
        records.selectExpr(
            "*", f"{text.split(column, separator, min_fields + 1)} AS _parts"
        )
        .selectExpr(
            "*", f"inline(array(struct(size(_parts) AS _width, {field_exprs})))"
        )
        .selectExpr("* EXCEPT (_parts, _width)", f"{reason_expr} AS reason")
    )


def select_valid_records(parsed: DataFrame, table: Table) -> DataFrame:
    """Return the valid records, projected to the columns of ``table``."""
    return parsed.filter("reason IS NULL").select(*table.columns)


def select_malformed_records(parsed: DataFrame, source: Table) -> DataFrame:
    """Return malformed records as quarantine rows. ``source`` has its id first, raw text last."""
    id_col, *_, raw_col = source.columns
    return parsed.filter("reason IS NOT NULL").selectExpr(
        f"'{source.name}' AS source",
        f"{id_col} AS record_id",
        "reason",
        f"{raw_col} AS raw",
    )


def line_counts(parsed: DataFrame, source: Table) -> DataFrame:
    """Return one row with a file's total and malformed line counts and first malformed line id."""
    return parsed.agg(
        F.expr(f"'{source.name}' AS source"),
        F.expr("count(*) AS total_lines"),
        F.expr("count(reason) AS malformed_lines"),
        F.expr("min(line_id) FILTER (WHERE reason IS NOT NULL) AS first_bad_line_id"),
    )


def load_products(lines: DataFrame) -> DataFrame:
    """Return one product row per valid catalog line."""
    return select_valid_records(parse_product_lines(lines), PRODUCTS)


def load_ratings(lines: DataFrame) -> DataFrame:
    """Return one rating row per valid rating line."""
    return select_valid_records(parse_rating_lines(lines), RATINGS)


def parse_rating_events(messages: DataFrame) -> DataFrame:
    """Return one rating, with its ``message_id``, per valid message."""
    return select_valid_records(parse_messages(messages), RATING_EVENTS)


def with_log_payload(logs: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Add ``payload``: the trimmed text after the first marker, up to the next marker if any.

    The payload is null for lines without the marker.
    """
    if not marker:
        raise ValueError("the marker must not be empty")
    literal = text.string_literal(marker)
    payload_expr = text.trim(f"split_part(line, {literal}, 2)")
    return logs.selectExpr(
        "*", f"if(contains(line, {literal}), {payload_expr}, NULL) AS payload"
    )


def extract_rating_logs(logs: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Return one rating message per log line with a payload. The payload is not validated here."""
    rating_logs = logs.filter(f"contains(line, {text.string_literal(marker)})")
    return (
        with_log_payload(rating_logs, marker)
        .filter("payload <> ''")
        .selectExpr(
            "log_id AS message_id",
            "arrived_at",
            f"'{MESSAGE_KEY}' AS message_key",
            "payload",
        )
    )
