"""Bucketed scans give the same answer however finely the order is bucketed.

A tiny bucket width splits every key's history into many buckets, so the
cross-bucket carry is exercised on every key, as it would be for a key that
holds a large share of all rows.
"""

from casework.operators import edits, feed, scan
from casework.sources import read_table
from compare import diff


def test_edit_results_do_not_depend_on_bucket_width(spark, sf001, monkeypatch):
    cases = read_table(spark, sf001, "cases")
    f = read_table(spark, sf001, "change_feed")
    wide = edits.edit_cases(cases, f)
    want = (wide.table.collect(), wide.log.collect(), wide.history.collect())
    monkeypatch.setattr(scan, "CHANGE_BUCKET", 7)
    narrow = edits.edit_cases(cases, f)
    assert diff(narrow.table.collect(), want[0]) is None
    assert diff(narrow.log.collect(), want[1]) is None
    assert diff(narrow.history.collect(), want[2]) is None


def test_late_changes_do_not_depend_on_bucket_width(spark, sf001, monkeypatch):
    f = read_table(spark, sf001, "change_feed")
    want = feed.late_changes(f).collect()
    monkeypatch.setattr(scan, "CHANGE_BUCKET", 3)
    assert diff(feed.late_changes(f).collect(), want) is None
