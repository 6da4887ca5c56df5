"""Tests for parsing the text formats. All malformed lines are synthetic."""

import math
import random
import re

import pytest

from shelfwise import schemas
from shelfwise.operators import history, parsing
from shelfwise.sources.lines import read_lines
from tests.support import make_df, make_lines_df, rows_of, session_settings

PADDING_CHARS = "".join(map(chr, range(0x21)))


def test_product_lines_are_split_and_trimmed_but_not_unquoted(spark):
    catalog_df = make_lines_df(
        spark,
        [
            "10^ 无线鼠标, 黑色\t^1,2^X10^https://example.com/10,a.jpg^外设|鼠标^\xa0轻便",
            '20^"Atlas ""Deluxe"""^4^X20^^books^',
            "30^Kettle^6^X30^url^kitchen^steel|fast^ignored",
        ],
    )
    assert rows_of(parsing.load_products(catalog_df)) == [
        (
            10,
            "无线鼠标, 黑色",
            "https://example.com/10,a.jpg",
            "外设|鼠标",
            "\xa0轻便",
            1,
        ),
        (20, '"Atlas ""Deluxe"""', "", "books", "", 2),
        (30, "Kettle", "url", "kitchen", "steel|fast", 3),
    ]


def test_rejection_reason_is_first_validation_error(spark):
    reasons = {
        None: "null_text",
        "": "too_few_fields",
        "x|y|z": "too_few_fields",
        "x|y|z|": "bad_user_id",
        "1|7.0|z|": "bad_product_id",
        "1|7|Infinity|": "bad_score",
        "1|7|4|1700000000000": "bad_ts",
        "+1|007|4.|-1|extra": None,
    }
    messages = make_df(
        spark, schemas.RATING_MESSAGES, [(1, None, None, text) for text in reasons]
    )
    assert (
        dict(parsing.parse_messages(messages).select("payload", "reason").collect())
        == reasons
    )


def read_rating(line):
    fields = [field.strip(PADDING_CHARS) for field in line.split(",")]
    int_re = r"[+-]?[0-9]+"
    float_re = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if len(fields) < 4 or not all(
        map(re.fullmatch, (int_re, int_re, float_re, int_re), fields)
    ):
        return None
    user = int(fields[0])
    product = int(fields[1])
    score = float(fields[2])
    ts = int(fields[3])
    in_range = (
        all(-(2**63) <= key < 2**63 for key in (user, product))
        and -(2**31) <= ts < 2**31
    )
    return (user, product, score, ts) if in_range and math.isfinite(score) else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_fuzzed_lines_matches_reference_parser(spark, ansi):
    rng = random.Random(1)
    mutations = [
        *"+-.eE0fdx,_ \t\n\0\x1f\x7f\x85\xa0\u2028７",
        "9" * 9,
        "0" * 30,
        "e400",
        "NaN",
    ]
    lines = []
    for _ in range(5000):
        chars = list(
            f"{rng.randrange(10**11)},{rng.randrange(99)},{rng.randrange(10) / 2},17"
        )
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(chars) + 1)
            chars[start : start + rng.randrange(3)] = rng.choice(mutations)
        lines.append("".join(chars))
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = rows_of(parsing.load_ratings(make_lines_df(spark, lines)))
    assert actual == sorted(filter(None, map(read_rating, lines)))


def test_log_payload_ends_at_second_marker(spark):
    marker = "it's ${a} .*\\:"
    logs = [
        f"INFO {marker} 1|2 ",
        "INFO",
        marker.upper() + "x",
        f"{marker}a\nb{marker}c",
    ]
    logs += [marker, None]
    logs_df = make_df(
        spark, schemas.APP_LOGS, [(n, None, line) for n, line in enumerate(logs)]
    )
    assert rows_of(parsing.extract_rating_logs(logs_df, marker).drop("arrived_at")) == [
        (0, "logProcessor", "1|2"),
        (3, "logProcessor", "a\nb"),
    ]


def test_cache_lists_round_trip(spark):
    rows = [
        (-(2**63), 0, 2**63 - 1, 0.1 + 0.2),
        (-(2**63), 1, -1, 1e-7),
        (0, 0, 5, 1e21),
    ]
    cache_df = history.to_cache_lists(make_df(spark, schemas.HISTORY, reversed(rows)))
    assert dict(cache_df.collect())["userId:0"] == ["5:1.0E21"]
    assert rows_of(history.parse_history_lists(cache_df)) == rows


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    first_lines = [f"a{n}é" for n in range(40)]
    second_lines = ["", *(f"b{n}" * 9 for n in range(300))]
    (tmp_path / "1.txt").write_text("\r\n".join(first_lines), encoding="utf-8")
    (tmp_path / "2.txt").write_text("\n".join(second_lines) + "\n", encoding="utf-8")
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(spark, small_splits_conf):
        numbered_lines = rows_of(read_lines(spark, str(tmp_path)))
    assert numbered_lines == list(enumerate(first_lines + second_lines, start=1))
