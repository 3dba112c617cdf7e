"""Standing reports, dashboard counts and case analytics.

Counting pattern: a child table is first reduced to distinct (parent, child)
pairs — a shuffle on both columns, so a parent with a huge share of children
is spread over many tasks — and then counted per parent with a partial
(map-side) aggregate.  Counts are joined to the parent afterwards, never
computed over a product of sibling joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import DASH, collapse_space, day, instant, severity_name, severity_rank
from casework.operators.scan import number_in_order


def distinct_count_by(df: DataFrame, key: str, item: str, out: str) -> DataFrame:
    """Number of distinct non-null ``item`` per ``key``, skew-safe."""
    return (df.select(key, item).where(F.col(item).isNotNull() & F.col(key).isNotNull())
            .distinct().groupBy(key).agg(F.count(F.lit(1)).alias(out)))


def _zero(df: DataFrame, cols) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    return df


def overview_counts(cases: DataFrame, evidence: DataFrame, suspects: DataFrame,
                    investigators: DataFrame, lab_requests: DataFrame) -> DataFrame:
    """One-row dashboard totals; only open cases are filtered."""
    c = cases.agg(F.count(F.lit(1)).alias("total_cases"),
                  F.count_if(F.col("current_status") == "OPEN").alias("open_cases"))
    others = [(evidence, "total_evidence"), (suspects, "suspects"),
              (investigators, "investigators"), (lab_requests, "lab_requests")]
    out = c
    for df, name in others:
        out = out.crossJoin(df.agg(F.count(F.lit(1)).alias(name)))
    return out.select(*[F.col(n).cast("long") for n in
                        ("total_cases", "open_cases", "total_evidence", "suspects",
                         "investigators", "lab_requests")])


def case_dashboard(cases: DataFrame, assignments: DataFrame, evidence: DataFrame,
                   clues: DataFrame) -> DataFrame:
    """Every case with its investigator, evidence and clue counts, newest opened first."""
    out = (cases.select("case_id", "title", "current_status", "date_opened")
           .join(distinct_count_by(assignments, "case_id", "investigator_id", "n_investigators"),
                 "case_id", "left")
           .join(distinct_count_by(evidence, "case_id", "evidence_id", "n_evidence"),
                 "case_id", "left")
           .join(distinct_count_by(clues, "case_id", "clue_id", "n_clues"), "case_id", "left"))
    out = _zero(out, ["n_investigators", "n_evidence", "n_clues"])
    return (out.orderBy(F.col("date_opened").desc_nulls_first(), F.col("case_id").asc())
            .select("case_id", "title", "current_status",
                    day(F.col("date_opened")).alias("date_opened"),
                    "n_investigators", "n_evidence", "n_clues"))


def recent_cases(cases: DataFrame, evidence: DataFrame, clues: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently opened cases with evidence and clue counts.

    The top-k is taken first (a bounded ``TakeOrderedAndProject``); its ``n``
    case ids are then the only keys the children are counted for.
    """
    top = (cases.select("case_id", "title", "current_status", "date_opened")
           .orderBy(F.col("date_opened").desc_nulls_first(), F.col("case_id").asc()).limit(n))
    keys = F.broadcast(top.select("case_id"))
    ev = distinct_count_by(evidence.join(keys, "case_id", "left_semi"), "case_id",
                           "evidence_id", "n_evidence")
    cl = distinct_count_by(clues.join(keys, "case_id", "left_semi"), "case_id",
                           "clue_id", "n_clues")
    out = _zero(top.join(ev, "case_id", "left").join(cl, "case_id", "left"),
                ["n_evidence", "n_clues"])
    return (out.orderBy(F.col("date_opened").desc_nulls_first(), F.col("case_id").asc())
            .select("case_id", "title", "current_status",
                    day(F.col("date_opened")).alias("date_opened"), "n_evidence", "n_clues"))


def evidence_status_summary(evidence: DataFrame) -> DataFrame:
    """Item counts per stored status (NULL is a group), largest first."""
    return (evidence.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("status").asc_nulls_last()))


def investigator_caseload(investigators: DataFrame, persons: DataFrame, assignments: DataFrame,
                          cases: DataFrame) -> DataFrame:
    """Per investigator: name, rank, department, case count and the sorted case titles.

    Titles are sorted by code point and joined with `` | ``, duplicates kept;
    an investigator without a joined case shows ``—``.
    """
    a = assignments.select("investigator_id", "case_id")
    n_cases = distinct_count_by(a, "investigator_id", "case_id", "n_cases")
    titles = (a.join(cases.select("case_id", "title"), "case_id")
              .groupBy("investigator_id")
              .agg(F.array_join(F.array_sort(F.collect_list("title")), " | ").alias("case_titles")))
    inv = investigators.select("investigator_id", "person_id", "rank", "department")
    out = (inv.join(persons.select("person_id", "full_name"), "person_id")
           .join(n_cases, "investigator_id", "left").join(titles, "investigator_id", "left"))
    return (_zero(out, ["n_cases"])
            .select("investigator_id", "full_name", "rank", "department", "n_cases",
                    F.coalesce(F.col("case_titles"), F.lit(DASH)).alias("case_titles"))
            .orderBy("investigator_id"))


def investigator_active_caseload(investigators: DataFrame, assignments: DataFrame,
                                 cases: DataFrame) -> DataFrame:
    """Per investigator: all assignments, those on open or pending cases, and those led."""
    active = cases.where(F.col("current_status").isin("OPEN", "PENDING")).select(
        "case_id", F.lit(1).alias("_active"))
    per = (assignments.select("investigator_id", "case_id", "role")
           .join(active, "case_id", "left")
           .groupBy("investigator_id")
           .agg(F.count(F.lit(1)).alias("n_total"),
                F.count("_active").alias("n_active"),
                F.count_if(F.col("role") == "Lead").alias("n_lead")))
    out = investigators.select("investigator_id").join(per, "investigator_id", "left")
    return _zero(out, ["n_total", "n_active", "n_lead"])


def monthly_case_intake(cases: DataFrame) -> DataFrame:
    """Cases opened per month and current status (NULL is a group)."""
    return (cases.groupBy(F.date_format("date_opened", "yyyy-MM").alias("month"), "current_status")
            .agg(F.count(F.lit(1)).alias("n_cases")))


def case_closure_times(cases: DataFrame) -> DataFrame:
    """Per opening year: cases opened, closed, and mean and longest days to close."""
    days = F.timestamp_diff("MICROSECOND", F.col("date_opened"), F.col("date_closed")) / 86400e6
    return (cases.select(F.year("date_opened").alias("year"), "date_closed",
                         days.alias("_days"))
            .groupBy("year")
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 F.count("date_closed").alias("n_closed"),
                 F.avg("_days").alias("avg_days_to_close"),
                 F.max("_days").alias("max_days_to_close")))


def lab_backlog(lab_requests: DataFrame) -> DataFrame:
    """Open lab work per analysis type as stored."""
    return (lab_requests.where(F.col("status").isin("PENDING", "IN_PROGRESS"))
            .groupBy("analysis_type")
            .agg(F.count_if(F.col("status") == "PENDING").alias("n_pending"),
                 F.count_if(F.col("status") == "IN_PROGRESS").alias("n_in_progress"),
                 F.min("request_date").alias("oldest_request"),
                 F.count_if(F.col("request_date").isNull()).alias("n_undated")))


def evidence_type_variants(evidence: DataFrame) -> DataFrame:
    """Free-text evidence types grouped by canonical spelling, with their variants."""
    canonical = F.upper(collapse_space(F.col("type"), "_"))
    per_spelling = (evidence.select(canonical.alias("canonical"), "type")
                    .groupBy("canonical", "type").agg(F.count(F.lit(1)).alias("_n")))
    return (per_spelling.groupBy("canonical")
            .agg(F.sum("_n").cast("long").alias("n_items"),
                 F.count("type").alias("n_spellings"),
                 F.array_sort(F.collect_list("type")).alias("spellings")))


def case_suspects(evidence_links: DataFrame, evidence: DataFrame, suspects: DataFrame) -> DataFrame:
    """Per case, linked suspects with active and fully exonerated counts and top threat."""
    pairs = (evidence_links.select("evidence_id", "suspect_id", "link_status")
             .join(evidence.select("evidence_id", "case_id"), "evidence_id")
             .groupBy("case_id", "suspect_id")
             .agg(F.max(F.coalesce(F.col("link_status") == "ACTIVE", F.lit(False)))
                  .alias("_active"),
                  F.min(F.coalesce(F.col("link_status") == "EXONERATED", F.lit(False)))
                  .alias("_exonerated")))
    threat = suspects.select("suspect_id", severity_rank(F.col("threat_level")).alias("_rank"))
    return (pairs.join(threat, "suspect_id", "left")
            .groupBy("case_id")
            .agg(F.count(F.lit(1)).alias("n_suspects"),
                 F.count_if("_active").alias("n_active"),
                 F.count_if("_exonerated").alias("n_exonerated"),
                 severity_name(F.max("_rank")).alias("max_threat")))


def stale_open_cases(cases: DataFrame, evidence: DataFrame, clues: DataFrame,
                     assignments: DataFrame, custody_log: DataFrame,
                     as_of: datetime = datetime(2026, 11, 1)) -> DataFrame:
    """Open cases whose latest recorded activity lies over a year before ``as_of``.

    Each child table is reduced to its latest time per parent before any join;
    custody rows are first reduced per evidence item, then mapped to cases.
    """
    ev = evidence.select("evidence_id", "case_id", "collection_date")
    latest_transfer = (custody_log.groupBy("evidence_id")
                       .agg(F.max("transfer_timestamp").alias("_t")))
    per_item = ev.join(latest_transfer, "evidence_id", "left")
    times = (per_item.select("case_id", F.greatest("collection_date", "_t").alias("_t"))
             .unionByName(clues.select("case_id", F.col("discovery_date").alias("_t")))
             .unionByName(assignments.select("case_id", F.col("assigned_date").alias("_t")))
             .groupBy("case_id").agg(F.max("_t").alias("_child")))
    at = instant(as_of)
    open_cases = cases.where(F.col("current_status") == "OPEN").select("case_id", "title",
                                                                        "date_opened")
    out = (open_cases.join(times, "case_id", "left")
           .withColumn("last_activity", F.greatest("date_opened", "_child"))
           .withColumn("_us", F.timestamp_diff("MICROSECOND", F.col("last_activity"), at)))
    return (out.where(F.col("_us") > F.lit(365 * 86400 * 1_000_000))
            .select("case_id", "title", "last_activity",
                    F.floor(F.col("_us") / F.lit(86400 * 1_000_000)).cast("long").alias("idle_days")))


def case_timeline(cases: DataFrame, assignments: DataFrame, evidence: DataFrame,
                  clues: DataFrame, custody_log: DataFrame) -> DataFrame:
    """One ordered timeline per stored case: opening, closing, assignments, evidence,
    clues and custody transfers, numbered from 1 by time, type, then reference id.

    Numbering is bucketed by quarter, so a case with a huge history is
    numbered by many tasks at once.
    """
    c = cases.select("case_id", "date_opened", "date_closed")
    ev = evidence.select("evidence_id", "case_id", "collection_date")
    events = (
        c.select("case_id", F.col("date_opened").alias("event_time"),
                 F.lit("opened").alias("event_type"), F.col("case_id").alias("ref_id"))
        .unionByName(c.select("case_id", F.col("date_closed").alias("event_time"),
                              F.lit("closed").alias("event_type"), F.col("case_id").alias("ref_id")))
        .unionByName(assignments.select("case_id", F.col("assigned_date").alias("event_time"),
                                        F.lit("assigned").alias("event_type"),
                                        F.col("investigator_id").alias("ref_id")))
        .unionByName(ev.select("case_id", F.col("collection_date").alias("event_time"),
                               F.lit("evidence").alias("event_type"),
                               F.col("evidence_id").alias("ref_id")))
        .unionByName(clues.select("case_id", F.col("discovery_date").alias("event_time"),
                                  F.lit("clue").alias("event_type"), F.col("clue_id").alias("ref_id")))
        .unionByName(custody_log.select("evidence_id", "transfer_timestamp", "transfer_id")
                     .join(ev.select("evidence_id", "case_id"), "evidence_id")
                     .select("case_id", F.col("transfer_timestamp").alias("event_time"),
                             F.lit("transfer").alias("event_type"),
                             F.col("transfer_id").alias("ref_id")))
    )
    events = (events.where(F.col("event_time").isNotNull())
              .join(c.select("case_id"), "case_id", "left_semi"))
    bucket = F.year("event_time") * 4 + F.quarter("event_time")
    numbered = number_in_order(events, ["event_time", "event_type", "ref_id"], bucket,
                               by=["case_id"], out="seq")
    return numbered.select("case_id", "seq", "event_time", "event_type", "ref_id")
