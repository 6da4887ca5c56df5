"""SQL expressions for strict parsing of text fields. Invalid input yields null."""

import re

# Padding is U+0000 to U+0020. Spark's built-in trim removes only spaces, and its casts accept more
# than the formats allow ("7.0" or "4f"), so each cast is guarded by a regex.
_PADDING = bytes(range(0x21))
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def string_literal(value: str) -> str:
    """Build a string literal, hex-encoded to bypass SQL escaping and variable substitution."""
    return f"CAST(X'{value.encode().hex()}' AS string)"


def trim(text: str) -> str:
    """Strip leading and trailing padding (U+0000 to U+0020), preserving other whitespace."""
    return f"btrim({text}, {string_literal(_PADDING.decode())})"


def split(text: str, separator: str, limit: int = -1) -> str:
    """Split on a literal separator, keeping empty fields. Quoting is not supported.

    With a ``limit``, return at most that many fields; the last holds the unsplit remainder.
    """
    return f"split({text}, {string_literal(re.escape(separator))}, {limit})"


def integer(text: str) -> str:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _cast_if_matching(text, _INTEGER, "bigint")


def epoch_seconds(text: str) -> str:
    """Parse epoch seconds. The value must fit in 32 bits, which rejects millisecond timestamps."""
    return f"CAST({_cast_if_matching(text, _INTEGER, 'int')} AS bigint)"


def number(text: str) -> str:
    """Parse an ASCII decimal with optional sign, decimal point and exponent as a finite double."""
    value = _cast_if_matching(text, _NUMBER, "double")
    return f"nullif(nullif({value}, double('inf')), double('-inf'))"


def _cast_if_matching(text: str, pattern: str, sql_type: str) -> str:
    padded_pattern = rf"\A[\x00-\x20]*+{pattern}[\x00-\x20]*+\z"
    return f"if({text} RLIKE r'{padded_pattern}', try_cast({text} AS {sql_type}), NULL)"
