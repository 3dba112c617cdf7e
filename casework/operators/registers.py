"""Registers: the list screens of cases, evidence, people, clues, custody and lab work.

Each operator takes the tables it reads as DataFrames and returns one lazy
DataFrame.  Joins are plain equi-joins on keys, so Catalyst picks the strategy
(broadcast for small dimensions under the configured threshold, sort-merge
otherwise) and prunes every scan to the columns used.  Sorts put NULLs last
ascending and first descending, and end on the key, so ties are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import DASH, day, label, or_dash, yes_no
from casework.operators.scan import look_up


def _keep_keys(df: DataFrame, column: str, keys: DataFrame | None) -> DataFrame:
    """Restrict ``df`` to the ids in ``keys`` (one-column DataFrame); None keeps all."""
    if keys is None:
        return df
    k = keys.select(F.col(keys.columns[0]).alias(column)).distinct()
    return df.join(k, column, "left_semi")


def case_list(cases: DataFrame, status: str | None = None) -> DataFrame:
    """Case register with opening and closing days, newest opened first."""
    c = cases if status is None else cases.where(F.col("current_status") == F.lit(status))
    return (c.select("case_id", "title", "current_status", "date_opened", "date_closed")
            .orderBy(F.col("date_opened").desc_nulls_first(), F.col("case_id").asc())
            .select("case_id", "title", "current_status",
                    day(F.col("date_opened")).alias("date_opened"),
                    F.coalesce(day(F.col("date_closed")), F.lit(DASH)).alias("date_closed")))


def lookup_rows(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Fetch the stored rows whose key is in ``keys``; each row once."""
    return _keep_keys(df, key, keys)


def case_evidence(evidence: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Evidence items of the given cases (all by default)."""
    return (_keep_keys(evidence, "case_id", keys)
            .select("case_id", "evidence_id", "type", "status", "description"))


def case_clues(clues: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Clues of the given cases (all by default)."""
    return (_keep_keys(clues, "case_id", keys)
            .select("case_id", "clue_id", "description", "discovery_date"))


def lab_request_list(lab_requests: DataFrame) -> DataFrame:
    """All lab requests as stored, newest id first."""
    return (lab_requests.select("request_id", "evidence_id", "analysis_type", "requested_by",
                                "request_date", "status")
            .orderBy(F.col("request_id").desc()))


def user_directory(users: DataFrame) -> DataFrame:
    """Account directory with the active flag shown as Yes or No."""
    return (users.select("user_id", "username", "full_name", "role",
                         yes_no(F.col("is_active"), 1).alias("active"))
            .orderBy("user_id"))


def key_labels(cases: DataFrame, evidence: DataFrame, persons: DataFrame) -> DataFrame:
    """Id-and-label dimension of cases, evidence and persons for pick lists."""
    parts = [
        cases.select(F.lit("case").alias("kind"), F.col("case_id").alias("id"),
                     label(F.col("case_id"), F.col("title")).alias("label")),
        evidence.select(F.lit("evidence").alias("kind"), F.col("evidence_id").alias("id"),
                        label(F.col("evidence_id"), F.col("type")).alias("label")),
        persons.select(F.lit("person").alias("kind"), F.col("person_id").alias("id"),
                       label(F.col("person_id"), F.col("full_name")).alias("label")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evidence_register(evidence: DataFrame, cases: DataFrame) -> DataFrame:
    """Evidence with its case title, newest id first."""
    c = cases.select("case_id", "title")
    return (evidence.join(c, "case_id")
            .select("evidence_id", "title", "type", "status",
                    or_dash(F.col("collected_by")).alias("collected_by"),
                    F.coalesce(day(F.col("collection_date")), F.lit(DASH)).alias("collection_date"))
            .orderBy(F.col("evidence_id").desc()))


def suspect_roster(suspects: DataFrame, persons: DataFrame) -> DataFrame:
    p = persons.select("person_id", "full_name", "cnic", "contact_number")
    return (suspects.join(p, "person_id")
            .select("suspect_id", "full_name", "cnic",
                    or_dash(F.col("contact_number")).alias("contact_number"),
                    "threat_level", "status")
            .orderBy("suspect_id"))


def investigator_roster(investigators: DataFrame, persons: DataFrame) -> DataFrame:
    p = persons.select("person_id", "full_name", "cnic")
    return (investigators.join(p, "person_id")
            .select("investigator_id", "full_name", "cnic",
                    or_dash(F.col("rank")).alias("rank"),
                    or_dash(F.col("department")).alias("department"),
                    or_dash(F.col("batch_no")).alias("batch_no"))
            .orderBy("investigator_id"))


def person_profiles(persons: DataFrame, suspects: DataFrame, investigators: DataFrame,
                    keys: DataFrame | None = None) -> DataFrame:
    """Full person records joined to each suspect and investigator row."""
    p = persons.select("person_id", "full_name", "cnic", "contact_number", "address")
    null = F.lit(None).cast("string")
    s = suspects.select(F.lit("suspect").alias("role"), F.col("suspect_id").alias("subtype_id"),
                        "person_id", "threat_level", "status",
                        null.alias("rank"), null.alias("department"), null.alias("batch_no"))
    i = investigators.select(F.lit("investigator").alias("role"),
                             F.col("investigator_id").alias("subtype_id"), "person_id",
                             null.alias("threat_level"), null.alias("status"),
                             "rank", "department", "batch_no")
    sub = _keep_keys(s.unionByName(i), "person_id", keys)
    return (sub.join(p, "person_id")
            .select("role", "subtype_id", "person_id", "full_name", "cnic", "contact_number",
                    "address", "threat_level", "status", "rank", "department", "batch_no"))


def clue_register(clues: DataFrame, cases: DataFrame) -> DataFrame:
    c = cases.select("case_id", "title")
    return (clues.join(c, "case_id")
            .select("clue_id", "title", or_dash(F.col("evidence_id")).alias("evidence_id"),
                    "description",
                    F.coalesce(day(F.col("discovery_date")), F.lit(DASH)).alias("discovery_date"),
                    or_dash(F.col("recorded_by")).alias("recorded_by"))
            .orderBy(F.col("clue_id").desc()))


def record_register(case_records: DataFrame, cases: DataFrame) -> DataFrame:
    """Reports prepared per case with the case title; a missing day stays NULL."""
    c = cases.select("case_id", "title")
    return (case_records.join(c, "case_id")
            .select("record_id", "title", "record_type", "status",
                    or_dash(F.col("prepared_by")).alias("prepared_by"),
                    day(F.col("record_date")).alias("record_date"))
            .orderBy(F.col("record_id").desc()))


def nomination_register(nominations: DataFrame, cases: DataFrame,
                        persons: DataFrame) -> DataFrame:
    """Persons nominated in cases, with case title, name and dissemination status."""
    c = cases.select("case_id", "title")
    p = persons.select("person_id", "full_name")
    return (nominations.join(c, "case_id").join(p, "person_id")
            .select("nomination_id", "title", "full_name",
                    or_dash(F.col("nominated_by")).alias("nominated_by"),
                    F.coalesce(day(F.col("nomination_date")), F.lit(DASH)).alias("nomination_date"),
                    or_dash(F.col("role_in_case")).alias("role_in_case"),
                    "dissemination_status")
            .orderBy(F.col("nomination_id").desc()))


def case_team(assignments: DataFrame, investigators: DataFrame, persons: DataFrame,
              keys: DataFrame | None = None) -> DataFrame:
    """Investigators on each case with name, rank and role."""
    i = investigators.select("investigator_id", "person_id", "rank")
    p = persons.select("person_id", "full_name")
    a = _keep_keys(assignments, "case_id", keys).select("case_id", "investigator_id", "role")
    return (a.join(i, "investigator_id").join(p, "person_id")
            .select("case_id", "investigator_id", "full_name", "rank", "role")
            .orderBy("case_id", "investigator_id"))


def _named_transfers(custody_log: DataFrame, persons: DataFrame) -> DataFrame:
    """Custody rows with receiver (must exist) and sender (``—`` if none) names."""
    to_p = persons.select(F.col("person_id").alias("transferred_to_id"),
                          F.col("full_name").alias("to_name"))
    from_p = persons.select(F.col("person_id").alias("transferred_from_id"),
                            F.col("full_name").alias("from_name"))
    # A store room or its keeper can take part in a large share of all transfers.
    received = look_up(custody_log, "transferred_to_id", to_p)
    return (look_up(received, "transferred_from_id", from_p, "left", counted=custody_log)
            .withColumn("from_name", F.coalesce(F.col("from_name"), F.lit(DASH)))
            .withColumn("locked", yes_no(F.col("is_locked"), "Y")))


def custody_register(custody_log: DataFrame, persons: DataFrame) -> DataFrame:
    """Transfers with sender and receiver names, newest id first."""
    c = custody_log.select("transfer_id", "evidence_id", "transferred_from_id",
                           "transferred_to_id", "access_type", "transfer_timestamp",
                           "is_locked", "reason")
    return (_named_transfers(c, persons)
            .select("transfer_id", "evidence_id", "from_name", "to_name",
                    or_dash(F.col("access_type")).alias("access_type"), "transfer_timestamp",
                    "locked", or_dash(F.col("reason")).alias("reason"))
            .orderBy(F.col("transfer_id").desc()))


def custody_report(custody_log: DataFrame, evidence: DataFrame, persons: DataFrame) -> DataFrame:
    """Chain-of-custody report by item, then time."""
    c = custody_log.select("transfer_id", "evidence_id", "transferred_from_id",
                           "transferred_to_id", "access_type", "transfer_timestamp", "is_locked")
    e = evidence.select("evidence_id", "type")
    return (_named_transfers(c, persons).join(e, "evidence_id")
            .select("transfer_id", "evidence_id", "type", "from_name", "to_name", "access_type",
                    "transfer_timestamp", "locked")
            .orderBy(F.col("evidence_id").asc(), F.col("transfer_timestamp").asc_nulls_last(),
                     F.col("transfer_id").asc()))


def suspect_evidence_matrix(evidence_links: DataFrame, suspects: DataFrame, persons: DataFrame,
                            evidence: DataFrame, by_severity: bool = False) -> DataFrame:
    """Every suspect-evidence link with names and evidence details.

    Threat level sorts as plain text, descending, NULL first (so MEDIUM comes
    before LOW); ``by_severity`` sorts CRITICAL first instead.
    """
    s = suspects.select("suspect_id", "person_id", "threat_level", "status")
    p = persons.select("person_id", "full_name")
    e = evidence.select("evidence_id", "type", "description")
    rows = (evidence_links.select("evidence_id", "suspect_id", "link_status", "link_reason")
            .join(s, "suspect_id").join(p, "person_id").join(e, "evidence_id"))
    if by_severity:
        from casework.functions import severity_rank
        first = severity_rank(F.col("threat_level")).desc_nulls_first()
    else:
        first = F.col("threat_level").desc_nulls_first()
    return (rows.orderBy(first, F.col("full_name").asc_nulls_last(), "evidence_id", "suspect_id")
            .select("evidence_id", "suspect_id", "full_name", "threat_level", "status", "type",
                    "description", "link_status", "link_reason"))


def active_lab_requests(lab_requests: DataFrame, evidence: DataFrame, cases: DataFrame) -> DataFrame:
    """Pending or in-progress lab work with evidence type and case title, oldest first."""
    e = evidence.select("evidence_id", "case_id", "type")
    c = cases.select("case_id", "title")
    return (lab_requests.where(F.col("status").isin("PENDING", "IN_PROGRESS"))
            .join(e, "evidence_id").join(c, "case_id")
            .orderBy(F.col("request_date").asc_nulls_last(), F.col("request_id").asc())
            .select("request_id", "type", "title", "analysis_type", "requested_by",
                    day(F.col("request_date")).alias("request_date"), "status"))


def lab_tech_persons(persons: DataFrame, users: DataFrame) -> DataFrame:
    """Persons whose space-trimmed, lower-cased name equals a lab-tech account's."""
    u = (users.where(F.col("role") == "lab_tech").where(F.col("full_name").isNotNull())
         .select("user_id", F.lower(F.trim(F.col("full_name"))).alias("_name")))
    p = (persons.where(F.col("full_name").isNotNull())
         .select("person_id", "full_name", F.lower(F.trim(F.col("full_name"))).alias("_name")))
    return (p.join(u, "_name")
            .select("person_id", "full_name", "user_id")
            .orderBy(F.col("full_name").asc_nulls_last(), "person_id", "user_id"))


def custody_handlers(investigators: DataFrame, persons: DataFrame, users: DataFrame) -> DataFrame:
    """Everyone who may hold evidence: investigators first, then lab-tech namesakes.

    One row per person; an investigator keeps the plain label.
    """
    p = persons.select("person_id", "full_name")
    inv = (investigators.select("person_id").distinct().join(p, "person_id")
           .select("person_id", "full_name", F.lit(0).alias("_group")))
    techs = (lab_tech_persons(persons, users).select("person_id", "full_name").distinct()
             .join(inv.select("person_id"), "person_id", "left_anti")
             .select("person_id", "full_name", F.lit(1).alias("_group")))
    both = inv.unionByName(techs)
    lab = F.when(F.col("_group") == 1,
                 F.concat(label(F.col("person_id"), F.col("full_name")), F.lit("  [Lab Tech]"))
                 ).otherwise(label(F.col("person_id"), F.col("full_name")))
    return (both.orderBy("_group", F.col("full_name").asc_nulls_last(), "person_id")
            .select("person_id", lab.alias("label")))


def case_dossier(cases: DataFrame, evidence: DataFrame, assignments: DataFrame,
                 clues: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per case with its header and the sorted ids of its evidence, team and clues.

    Each child list is built by one grouped aggregation per child table and
    joined to the case by key; lists are complete (no cap) and empty, not NULL,
    when a case has no children.
    """
    c = _keep_keys(cases, "case_id", keys)

    def ids(df: DataFrame, id_col: str, out: str) -> DataFrame:
        return (df.select("case_id", id_col).where(F.col(id_col).isNotNull())
                .groupBy("case_id")
                .agg(F.sort_array(F.collect_list(id_col)).alias(out)))

    empty = F.array().cast("array<bigint>")
    out = (c.select("case_id", "title", "current_status", "date_opened", "date_closed",
                    "description")
           .join(ids(evidence, "evidence_id", "evidence_ids"), "case_id", "left")
           .join(ids(assignments, "investigator_id", "team_ids"), "case_id", "left")
           .join(ids(clues, "clue_id", "clue_ids"), "case_id", "left"))
    for col in ("evidence_ids", "team_ids", "clue_ids"):
        out = out.withColumn(col, F.coalesce(F.col(col), empty))
    return out.select("*", F.size("evidence_ids").alias("n_evidence"),
                      F.size("team_ids").alias("n_team"), F.size("clue_ids").alias("n_clues"))


def case_status_trail(case_status_log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every status-log row of the given cases, newest log id first (not by time), uncapped."""
    return (_keep_keys(case_status_log, "case_id", keys)
            .select("log_id", "case_id", "new_status", "updated_by", "updated_at", "reason")
            .orderBy(F.col("log_id").desc()))


def evidence_audit_trail(evidence_audit_log: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Every field-audit row of the given items, newest log id first, uncapped."""
    return (_keep_keys(evidence_audit_log, "evidence_id", keys)
            .select("log_id", "evidence_id", "field_changed", "old_value", "new_value",
                    "changed_by", "changed_at")
            .orderBy(F.col("log_id").desc()))


def latest_log_rows(log: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` log rows with the highest log id (a bounded top-k)."""
    return log.orderBy(F.col("log_id").desc()).limit(n)


def case_edit_history(cases_history: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Each case's before-images: prior status and title per edit, newest first."""
    return (_keep_keys(cases_history, "case_id", keys)
            .select("case_id", "history_id", "old_status", "title", "changed_at")
            .orderBy(F.col("case_id").asc(), F.col("history_id").desc()))
