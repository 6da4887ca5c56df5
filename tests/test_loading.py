"""Tests for the loading jobs. All malformed lines are synthetic."""

from shelfwise import schemas
from shelfwise.plans import layouts
from tests.support import make_df, make_lines_df, rows_of

CATALOG = ["10^Kettle^1^X^url^kitchen^steel"]


def test_cache_dump_import_counts_ignored_keys_and_malformed_entries(spark, location):
    dump = [
        ("userId:5", ["1:4", None, "x", "2:3"]),
        ("userId:05", ["1:4", "x"]),
        ("uid:5", []),
    ]
    imported = layouts.import_cache_dump(
        make_df(spark, schemas.RECENT_LISTS, dump), location
    )
    assert rows_of(imported.read(schemas.HISTORY)) == [(5, 0, 1, 4.0), (5, 3, 2, 3.0)]
    assert imported.note == {"ignored_keys": 2, "malformed_entries": 2}
