"""SQL date and time expressions on epoch seconds."""

from shelfwise.functions.text import string_literal

HOUR = 3600
DAY = 24 * HOUR


def date(seconds: str, zone: str = "UTC") -> str:
    """Convert epoch seconds to the calendar date in ``zone``."""
    if zone != "UTC":
        seconds = f"unix_seconds(from_utc_timestamp(timestamp_seconds({seconds}), {string_literal(zone)}))"
    return f"date_from_unix_date(CAST(floor({seconds} / {DAY}) AS int))"


def year_month(seconds: str, zone: str = "UTC") -> str:
    """Return the calendar month in ``zone`` as ``year * 100 + month``."""
    date_expr = date(seconds, zone)
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def hour_start(seconds: str) -> str:
    """Floor epoch seconds to the start of the UTC hour. Also handles timestamps before 1970."""
    return f"({seconds} - pmod({seconds}, {HOUR}))"
