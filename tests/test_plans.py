"""Plan checks: every job stays in JVM expressions, and the large scans are pruned."""

import inspect
import re

import pytest

from casework.operators import quality
from casework.plans import load
from casework.plans import queries as Q
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_edit_decisions_have_no_python(spark, sf001):
    from casework.operators import edits
    from casework.sources import read_table
    res = edits.edit_cases(read_table(spark, sf001, "cases"), read_table(spark, sf001, "change_feed"))
    for df in (res.table, res.history, res.log, res.decisions):
        assert not any(p in _plan(df) for p in PYTHON_NODES)


def test_custody_report_reads_only_the_columns_it_uses(spark, sf001):
    plan = Q.custody_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "signature_proof" not in plan and "reason" not in plan


@pytest.fixture
def large_suspects(spark):
    """Suspects and persons too large to broadcast, one suspect without a person and two with the same one."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    ids = spark.range(1, 30_001)
    persons = ids.selectExpr("id AS person_id", "'Made Up' AS full_name", "printf('%05d-0000000-0', id) AS cnic",
                             "CAST(NULL AS STRING) AS contact_number", "CAST(NULL AS STRING) AS address")
    suspects = ids.selectExpr("id AS suspect_id", "CASE id WHEN 7 THEN 99999 WHEN 8 THEN 9 ELSE id END AS person_id",
                              "'LOW' AS threat_level", "'ACTIVE' AS status")
    yield {"persons": persons, "suspects": suspects}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_loading_checks_keys_without_moving_whole_rows(large_suspects):
    checked = load.violations("suspects", large_suspects["suspects"], large_suspects)
    assert "Exchange hashpartitioning" not in _plan(checked)
    broken = {r.suspect_id: [b.rule for b in r._broken] for r in checked.where("size(_broken) > 0").collect()}
    assert broken == {7: ["foreign_key"], 8: ["unique"], 9: ["unique"]}


def test_audit_checks_keys_without_moving_whole_rows(large_suspects):
    audit = load.integrity_audit(large_suspects)
    assert "LeftOuter" in _plan(audit) and not re.search(r"SortMergeJoin.*LeftOuter", _plan(audit))
    assert {(r.table_name, r.rule, r.n_rows) for r in audit.collect()} == {("suspects", "foreign_key", 1), ("suspects", "unique", 2)}


def test_repeated_values_are_found_without_sorting_all_rows(large_suspects):
    held = quality.stored_unique_violations(large_suspects)
    assert "SortMergeJoin" not in _plan(held)
    assert {(r.row_ref, r.column_name) for r in held.collect()} == {("8", "person_id"), ("9", "person_id")}


def test_missing_parents_are_found_without_sorting_all_rows(large_suspects):
    orphans = quality.stored_orphans(large_suspects)
    assert "SortMergeJoin" not in _plan(orphans)
    assert [tuple(r) for r in orphans.collect()] == [("suspects", "7", "person_id")]
