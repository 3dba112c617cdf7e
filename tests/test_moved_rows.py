"""Edits and versions move to their rows once, and only rows with very many edits are split; all rows are made up."""

from pyspark.sql import functions as F

import builders
from casework import schema
from casework.operators import edits, scan, versions


def moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_earlier_values_are_found_where_the_rows_lie(spark):
    rows = spark.range(100).selectExpr("id % 10 AS place", "id AS change_id").repartition("place")
    found = scan.max_before(rows, "place", {"last": F.col("change_id")}, crowded=scan.crowded_keys(rows, "place"))
    assert moves(found) == 1
    assert {r.change_id: r.last for r in found.collect()} == {i: i - 10 if i >= 10 else None for i in range(100)}


def case_edits(spark):
    cases = builders.cases(spark, [{"case_id": i, "title": "Mill Road", "date_opened": builders.T0, "current_status": "OPEN"} for i in (1, 2, 3)])
    changes = [(i, "cases", "edit", 2 if i % 7 == 0 else 1, {"current_status": "CLOSED" if i % 2 else "OPEN"}) for i in range(40)]
    return cases, builders.feed(spark, changes)


def test_versions_move_each_table_once(spark):
    cases, feed = case_edits(spark)
    decisions = edits.edit_cases(cases, feed).decisions
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # the edits, their first times, and the stored rows for the first and for the later versions
        assert moves(versions.row_versions(cases, decisions, "case_id", edits.CASE_FIELDS)) <= 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_versions_of_a_row_with_very_many_edits_are_the_same(spark, monkeypatch):
    def listed():
        cases, feed = case_edits(spark)
        rows = versions.row_versions(cases, edits.edit_cases(cases, feed).decisions, "case_id", edits.CASE_FIELDS)
        return sorted(map(str, rows.collect()))

    together = listed()
    monkeypatch.setattr(scan, "CHANGE_BUCKET", 9)  # case 1 has 34 edits, case 2 has 6
    assert listed() == together
