"""Whole-feed application keeps the tables consistent."""

import pytest
from pyspark.sql import functions as F

from casework import schema as S
from casework.operators import quality
from casework.plans import publish
from casework.sources import read_table


@pytest.fixture(scope="module")
def applied(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in S.STORED_TABLES}
    out = publish.apply_change_feed(t, read_table(spark, sf001, "change_feed"))
    return t, {n: df.cache() for n, df in out.items()}


def test_no_change_leaves_an_orphan(applied):
    before, after = applied
    old = {tuple(r) for r in quality.stored_orphans(before).collect()}
    new = {tuple(r) for r in quality.stored_orphans({n: after[n] for n in S.STORED_TABLES}).collect()}
    assert new <= old


def test_keys_stay_unique(applied):
    _, after = applied
    for name in S.STORED_TABLES + ["cases_history", "evidence_history", "suspects_history",
                                   "case_status_log", "evidence_audit_log"]:
        keys = S.PRIMARY_KEYS[name]
        df = after[name]
        assert df.select(*keys).distinct().count() == df.count(), name


def test_log_and_history_ids_are_consecutive(applied):
    _, after = applied
    for name, col in [("cases_history", "history_id"), ("case_status_log", "log_id"),
                      ("evidence_audit_log", "log_id"), ("evidence_history", "history_id")]:
        r = after[name].agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
        assert (r[0], r[1]) == (1, r[2]), name


def test_every_rejected_change_has_a_reason(applied):
    _, after = applied
    assert after["rejects"].where(F.col("rule").isNull()).count() == 0
    assert after["rejects"].select("change_id").distinct().count() == after["rejects"].count()


def test_published_reports_hold_each_report_whole(spark, sf001):
    from casework.plans import queries as Q
    got = {r.report_name: r.n_rows for r in Q.publish_reports(spark, sf001).collect()}
    assert set(got) == set(publish.REPORTS)
    for name in publish.REPORTS:
        assert got[name] == getattr(Q, name)(spark, sf001).count(), name


def test_loader_counts_add_up(spark, sf001):
    from casework.plans import queries as Q
    for r in Q.load_case_tables(spark, sf001).collect():
        assert r.rows_read == r.rows_loaded + r.rows_quarantined, r.table_name
