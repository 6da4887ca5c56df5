"""Tests for detecting license notices embedded in synthetic text."""

import textwrap

import pytest

from shelfwise.llm.license_templates import TEMPLATES, Template
from shelfwise.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT_GRANT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def scan_notices(spark, texts, **options):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "notices")
    return [row.notices for row in sorted(scan_licenses(docs, **options).collect())]


def test_identifies_each_template_regardless_of_formatting(spark):
    wrapped = [
        textwrap.fill(t.text.upper(), 30, subsequent_indent=" * ") for t in TEMPLATES
    ]
    texts = [
        f"{generate_text(n)}\n“{notice}”\n{generate_text(-n)}"
        for n, notice in enumerate(wrapped)
    ]
    results = scan_notices(spark, texts)
    for template, notice, text, (detected,) in zip(TEMPLATES, wrapped, texts, results):
        assert (detected.license, detected.exact) == (template.license, True)
        assert text[detected.start : detected.end] == notice.rstrip(".")
        assert detected.saved_bytes > 0 or len(template.text) < 20


def test_modified_notice_reports_missing_and_added_words(spark):
    modified = MIT_GRANT.replace("hereby granted", "hereby not granted").replace(
        "sublicense, ", ""
    )
    (detected,), unrelated = scan_notices(
        spark, [modified, "Under the MIT campus, free of charge."]
    )
    assert (detected.license, detected.exact) == ("MIT", False)
    assert (detected.missing, detected.added) == (["sublicense"], ["not"])
    assert not any(notice.exact for notice in unrelated)


def test_detects_adjacent_repeated_and_trailing_notices(spark):
    notice_pair = "All rights reserved. Released under the MIT License. "
    texts = [
        notice_pair * 150,
        f"{MIT_GRANT} " * 7,
        f"{generate_text(0, 50_000)} Licensed under CC BY-NC 4.0",
    ]
    actual = [
        [n.license for n in notices if n.exact]
        for notices in scan_notices(spark, texts)
    ]
    assert actual == [
        ["LicenseRef-All-Rights-Reserved", "MIT"] * 150,
        ["MIT"] * 7,
        ["CC-BY-NC-4.0"],
    ]


def test_texts_without_complete_notice_have_no_matches(spark):
    texts = [*EDGE_CASE_TEXTS * 2, "All rights", "reserved.", generate_text(1, 5000)]
    assert scan_notices(spark, texts) == [[]] * len(texts)
    assert scan_notices(spark, []) == []


def test_ties_are_broken_by_template_order(spark):
    duplicate_templates = [
        Template(name, "For use inside the company only.")
        for name in ("first", "second")
    ]
    ((detected,),) = scan_notices(
        spark,
        ["for use inside the company only"],
        templates=duplicate_templates,
        winners=1,
    )
    assert detected.license == "first"


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_notices(spark, [], templates=[Template("MIT", "MIT License")])
