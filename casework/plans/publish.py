"""Publishing the standing reports and applying a whole change feed.

:func:`publish_reports` computes the six standing reports and writes each to
its own folder.  :func:`apply_change_feed` applies a change feed to the stored
tables — de-duplicate, authorize, guard, insert (parents first), edit, delete
(children first) — and writes the new tables, their histories, the audit logs
and every rejected change with its reason.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import edits, feed, inserts, registers, reports
from casework.runtime import side_by_side, written

REPORTS = ["case_dashboard", "custody_report", "suspect_evidence_matrix", "active_lab_requests",
           "evidence_status_summary", "investigator_caseload"]


def standing_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "case_dashboard": reports.case_dashboard(t["cases"], t["assignments"], t["evidence"],
                                                 t["clues"]),
        "custody_report": registers.custody_report(t["custody_log"], t["evidence"], t["persons"]),
        "suspect_evidence_matrix": registers.suspect_evidence_matrix(
            t["evidence_links"], t["suspects"], t["persons"], t["evidence"]),
        "active_lab_requests": registers.active_lab_requests(t["lab_requests"], t["evidence"],
                                                             t["cases"]),
        "evidence_status_summary": reports.evidence_status_summary(t["evidence"]),
        "investigator_caseload": reports.investigator_caseload(
            t["investigators"], t["persons"], t["assignments"], t["cases"]),
    }


def publish_reports(spark: SparkSession, t: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each standing report to ``<out_root>/<report>``; rows written per report."""
    counts = []
    for name, df in standing_reports(t).items():
        path = f"{out_root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report_name string, n_rows bigint")


def _rejects(*frames: DataFrame) -> DataFrame:
    cols = ["change_id", "target", "rule"]
    return reduce(lambda a, b: a.unionByName(b), [f.select(*cols) for f in frames])


def apply_change_feed(t: dict[str, DataFrame], change_feed: DataFrame,
                      id_offsets: dict[str, int] | None = None) -> dict[str, DataFrame]:
    """Apply a change feed to the stored tables; returns every output table.

    See :func:`apply_change_feed_with_keys`, which also names the changed keys.
    """
    return apply_change_feed_with_keys(t, feed.dedupe_feed(change_feed), id_offsets)[0]


# Key of each table a change can alter.
CHANGED_KEYS = {"persons": "person_id", "suspects": "suspect_id", "cases": "case_id",
                "evidence": "evidence_id", "custody_log": "transfer_id",
                "lab_requests": "request_id"}


def apply_change_feed_with_keys(t: dict[str, DataFrame], change_feed: DataFrame,
                                id_offsets: dict[str, int] | None = None,
                                earlier_logs: dict[str, DataFrame] | None = None
                                ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Apply a change feed without copies; returns the output tables and, per altered table, its changed keys.

    Order: inserts (cases, evidence, transfers, lab requests, new suspects),
    then edits (cases, evidence, lab requests, suspects), then deletes
    (evidence before cases, then suspects).  ``id_offsets`` continues history
    and log ids from earlier runs (keys: the output table names); rows that have
    an entry in ``earlier_logs`` can't be deleted any more.
    """
    offsets = id_offsets or {}
    # Written as a table, so that each step reads only its own target's changes and fields.
    changes = written(feed.with_permission(change_feed, t["users"])
                      .where(F.col("change_id").isNotNull()), "changes")
    allowed = changes.where("allowed").select(*change_feed.columns)
    denied = changes.where(~F.col("allowed")).select("change_id", "target", F.col("reason").alias("rule"))
    guard = feed.guard_append_only(allowed)
    log_rejects = guard.where(~F.col("accepted")).select(
        "change_id", "target", F.concat(F.lit("append_only:"), F.col("code").cast("string"))
        .alias("rule"))

    together = partial(side_by_side, changes.sparkSession)
    ins, reg = together(partial(inserts.insert_rows, t, allowed),
                        partial(inserts.register_persons, t["persons"], t["suspects"], allowed))
    cur = t | ins.tables | {"persons": reg.persons, "suspects": reg.suspects}

    # Lab requests only look up which evidence there is, and edits of evidence leave that alone.
    ce, ee, lr, up = together(partial(edits.edit_cases, cur["cases"], allowed),
                              partial(edits.edit_evidence, cur["evidence"], allowed),
                              partial(edits.update_rows, cur["lab_requests"], cur["evidence"], allowed),
                              partial(edits.update_persons, cur["suspects"], cur["persons"], allowed))
    cur["cases"], cur["evidence"], cur["lab_requests"] = ce.table, ee.table, lr.table
    cur["persons"] = edits.person_rows(up, cur["persons"])
    cur["suspects"] = up.table.select(*t["suspects"].columns)

    def logged(name: str, new: DataFrame, key: str) -> tuple[str, DataFrame]:
        rows = new.select(key)
        return name, rows.unionByName(earlier_logs[name].select(key)) if name in (earlier_logs or {}) else rows

    logs = {"cases": logged("case_status_log", ce.log, "case_id"),
            "evidence": logged("evidence_audit_log", ee.log, "evidence_id")}
    dr, dp = together(partial(inserts.delete_rows, cur, allowed, logs), partial(inserts.delete_persons, cur, allowed))
    cur |= dr.tables | dp.tables
    blocked = (dr.outcomes.unionByName(dp.outcomes.withColumn("target", F.lit("suspects")))
               .where(F.col("outcome") != "deleted")
               .select("change_id", "target", F.col("outcome").alias("rule")))

    def shift(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.withColumn(col, F.col(col) + F.lit(offsets.get(name, 0)))

    out = dict(cur)
    out["cases_history"] = shift(ce.history, "history_id", "cases_history")
    out["evidence_history"] = shift(ee.history, "history_id", "evidence_history")
    out["suspects_history"] = shift(up.history, "history_id", "suspects_history")
    out["case_status_log"] = shift(ce.log, "log_id", "case_status_log")
    out["evidence_audit_log"] = shift(ee.log, "log_id", "evidence_audit_log")
    out["rejects"] = _rejects(denied, log_rejects, ins.rejects, reg.rejects, ce.rejects,
                              ee.rejects, lr.rejects, up.rejects, blocked)

    def keys(name: str, *frames: DataFrame) -> DataFrame:
        k = CHANGED_KEYS[name]
        return reduce(lambda a, b: a.unionByName(b), [f.select(k) for f in frames]).distinct()

    def accepted(res: edits.EditResult, key: str, alias: str | None = None) -> DataFrame:
        return res.decisions.where("_acc").select(F.col(key).alias(alias or key))

    changed = {
        "cases": keys("cases", ins.new_rows["cases"], accepted(ce, "case_id"),
                      dr.deleted["cases"]),
        "evidence": keys("evidence", ins.new_rows["evidence"], accepted(ee, "evidence_id"),
                         dr.deleted["evidence"]),
        "custody_log": keys("custody_log", ins.new_rows["custody_log"]),
        "lab_requests": keys("lab_requests", ins.new_rows["lab_requests"],
                             accepted(lr, "request_id")),
        "persons": keys("persons", reg.new_persons, accepted(up, "_person", "person_id"),
                        dp.deleted["persons"]),
        "suspects": keys("suspects", reg.new_suspects, accepted(up, "suspect_id"),
                         dp.deleted["suspects"]),
    }
    return out, changed


def write_outputs(spark: SparkSession, outputs: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each output table to its folder; rows written per table."""
    counts = []
    for name, df in outputs.items():
        path = f"{out_root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")
