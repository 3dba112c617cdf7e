"""Named jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``), scans only the tables it needs with their
declared schemas, and returns the job's lazy DataFrame.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.operators import (administration, archive, clues, duplicates, edits, feed, lab, links, quality,
                                 registers, reports, resolve, seals, versions)
from casework.operators.investigators import investigator_profiles
from casework.operators.investigators import maintain_investigators as investigator_changes
from casework.plans import administration as admin_plans
from casework.plans import load, publish
from casework.runtime import cut_lineage, fresh_dir
from casework.schema import STORED_TABLES
from casework.sources import snapshot
from casework.sources.tables import read_table


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# --- registers -------------------------------------------------------------

def case_list(spark: SparkSession, root: str) -> DataFrame:
    (cases,) = _read(spark, root, "cases")
    return registers.case_list(cases)


def lookup_cases(spark: SparkSession, root: str) -> DataFrame:
    """Stored cases named by case changes in the feed."""
    cases, change_feed = _read(spark, root, "cases", "change_feed")
    keys = (change_feed.where((F.col("target") == "cases") & F.col("row_id").isNotNull())
            .select(F.col("row_id").alias("case_id")))
    return registers.lookup_rows(cases, "case_id", keys)


def case_evidence(spark: SparkSession, root: str) -> DataFrame:
    (evidence,) = _read(spark, root, "evidence")
    return registers.case_evidence(evidence)


def case_clues(spark: SparkSession, root: str) -> DataFrame:
    (clues,) = _read(spark, root, "clues")
    return registers.case_clues(clues)


def lab_request_list(spark: SparkSession, root: str) -> DataFrame:
    (requests,) = _read(spark, root, "lab_requests")
    return registers.lab_request_list(requests)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    (users,) = _read(spark, root, "users")
    return registers.user_directory(users)


def key_labels(spark: SparkSession, root: str) -> DataFrame:
    return registers.key_labels(*_read(spark, root, "cases", "evidence", "persons"))


def evidence_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.evidence_register(*_read(spark, root, "evidence", "cases"))


def suspect_roster(spark: SparkSession, root: str) -> DataFrame:
    return registers.suspect_roster(*_read(spark, root, "suspects", "persons"))


def investigator_roster(spark: SparkSession, root: str) -> DataFrame:
    return registers.investigator_roster(*_read(spark, root, "investigators", "persons"))


def person_profiles(spark: SparkSession, root: str) -> DataFrame:
    return registers.person_profiles(*_read(spark, root, "persons", "suspects", "investigators"))


def clue_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.clue_register(*_read(spark, root, "clues", "cases"))


def record_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.record_register(*_read(spark, root, "case_records", "cases"))


def nomination_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.nomination_register(*_read(spark, root, "nominations", "cases", "persons"))


def case_team(spark: SparkSession, root: str) -> DataFrame:
    return registers.case_team(*_read(spark, root, "assignments", "investigators", "persons"))


def custody_register(spark: SparkSession, root: str) -> DataFrame:
    return registers.custody_register(*_read(spark, root, "custody_log", "persons"))


def custody_report(spark: SparkSession, root: str) -> DataFrame:
    return registers.custody_report(*_read(spark, root, "custody_log", "evidence", "persons"))


def suspect_evidence_matrix(spark: SparkSession, root: str) -> DataFrame:
    return registers.suspect_evidence_matrix(
        *_read(spark, root, "evidence_links", "suspects", "persons", "evidence"))


def active_lab_requests(spark: SparkSession, root: str) -> DataFrame:
    return registers.active_lab_requests(*_read(spark, root, "lab_requests", "evidence", "cases"))


def lab_tech_persons(spark: SparkSession, root: str) -> DataFrame:
    return registers.lab_tech_persons(*_read(spark, root, "persons", "users"))


def custody_handlers(spark: SparkSession, root: str) -> DataFrame:
    return registers.custody_handlers(*_read(spark, root, "investigators", "persons", "users"))


def case_dossier(spark: SparkSession, root: str) -> DataFrame:
    return registers.case_dossier(*_read(spark, root, "cases", "evidence", "assignments", "clues"))


# --- reports ---------------------------------------------------------------

def overview_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.overview_counts(
        *_read(spark, root, "cases", "evidence", "suspects", "investigators", "lab_requests"))


def case_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.case_dashboard(*_read(spark, root, "cases", "assignments", "evidence", "clues"))


def recent_cases(spark: SparkSession, root: str) -> DataFrame:
    return reports.recent_cases(*_read(spark, root, "cases", "evidence", "clues"))


def evidence_status_summary(spark: SparkSession, root: str) -> DataFrame:
    (evidence,) = _read(spark, root, "evidence")
    return reports.evidence_status_summary(evidence)


def investigator_caseload(spark: SparkSession, root: str) -> DataFrame:
    return reports.investigator_caseload(
        *_read(spark, root, "investigators", "persons", "assignments", "cases"))


def investigator_active_caseload(spark: SparkSession, root: str) -> DataFrame:
    return reports.investigator_active_caseload(
        *_read(spark, root, "investigators", "assignments", "cases"))


def monthly_case_intake(spark: SparkSession, root: str) -> DataFrame:
    (cases,) = _read(spark, root, "cases")
    return reports.monthly_case_intake(cases)


def case_closure_times(spark: SparkSession, root: str) -> DataFrame:
    (cases,) = _read(spark, root, "cases")
    return reports.case_closure_times(cases)


def lab_backlog(spark: SparkSession, root: str) -> DataFrame:
    (requests,) = _read(spark, root, "lab_requests")
    return reports.lab_backlog(requests)


def evidence_type_variants(spark: SparkSession, root: str) -> DataFrame:
    (evidence,) = _read(spark, root, "evidence")
    return reports.evidence_type_variants(evidence)


def case_suspects(spark: SparkSession, root: str) -> DataFrame:
    return reports.case_suspects(*_read(spark, root, "evidence_links", "evidence", "suspects"))


def stale_open_cases(spark: SparkSession, root: str) -> DataFrame:
    return reports.stale_open_cases(
        *_read(spark, root, "cases", "evidence", "clues", "assignments", "custody_log"),
        as_of=datetime(2026, 11, 1))


def case_timeline(spark: SparkSession, root: str) -> DataFrame:
    return reports.case_timeline(
        *_read(spark, root, "cases", "assignments", "evidence", "clues", "custody_log"))


# --- custody ---------------------------------------------------------------


# --- lab work --------------------------------------------------------------

def evidence_degradation(spark: SparkSession, root: str) -> DataFrame:
    (states,) = _read(spark, root, "physical_states")
    return lab.evidence_degradation(states)


def lab_state_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return lab.lab_state_mismatches(*_read(spark, root, "lab_requests", "physical_states"))


# --- relationships ---------------------------------------------------------

def suspect_co_links(spark: SparkSession, root: str) -> DataFrame:
    return links.suspect_co_links(*_read(spark, root, "evidence_links", "evidence"))


def case_link_components(spark: SparkSession, root: str) -> DataFrame:
    return links.case_link_components(*_read(spark, root, "evidence_links", "evidence"))


def duplicate_person_candidates(spark: SparkSession, root: str) -> DataFrame:
    (persons,) = _read(spark, root, "persons")
    return links.duplicate_person_candidates(persons)


# --- change feed -----------------------------------------------------------

def dedupe_feed(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _read(spark, root, "change_feed")
    return feed.dedupe_feed(f)


def late_changes(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _read(spark, root, "change_feed")
    return feed.late_changes(f)


def authorize_requests(spark: SparkSession, root: str) -> DataFrame:
    f, users = _read(spark, root, "change_feed", "users")
    return feed.authorize_requests(feed.dedupe_feed(f), users)


def authorize_admin_feed(spark: SparkSession, root: str) -> DataFrame:
    f, users = _read(spark, root, "admin_feed", "users")
    return feed.authorize_requests(feed.dedupe_feed(f), users, feed.ADMIN_PERMISSIONS)


def maintain_clues(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """The clues after all changes; refused changes are written below ``tables_out`` if it is given."""
    done = clues.maintain_clues(*_read(spark, root, "clues", "cases", "evidence", "admin_feed"))
    if tables_out:
        done.refused.write.parquet(f"{tables_out}/refused_changes")
    return done.clues


def _maintained(done: administration.Maintained, tables_out: str | None) -> DataFrame:
    """The table after all changes; refused changes are written below ``tables_out`` if it is given."""
    if tables_out:
        done.refused.write.parquet(f"{tables_out}/refused_changes")
    return done.table


def maintain_case_records(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """The case records that remain after the additions, edits and deletions of the administrative feed."""
    return _maintained(administration.maintain_case_records(*_read(spark, root, "case_records", "cases", "admin_feed")), tables_out)


def maintain_nominations(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """All nominations after the additions and status changes of the administrative feed."""
    return _maintained(administration.maintain_nominations(*_read(spark, root, "nominations", "cases", "persons", "admin_feed")), tables_out)


def maintain_users(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """All accounts after the additions and edits of the administrative feed."""
    return _maintained(administration.maintain_users(*_read(spark, root, "users", "admin_feed")), tables_out)


INVESTIGATOR_TABLES = ["persons", "investigators", "suspects", "assignments", "custody_log", "nominations"]


def maintain_investigators(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """Investigators with their persons after the administrative feed.

    If ``tables_out`` is given, persons, investigators and refused changes are written below it.
    """
    done = investigator_changes(_tables(spark, root, INVESTIGATOR_TABLES), read_table(spark, root, "admin_feed"))
    if tables_out:
        publish.write_outputs(spark, {"persons": done.persons, "investigators": done.investigators,
                                      "refused_changes": done.refused}, tables_out)
    return investigator_profiles(done)


def apply_admin_feed(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """What became of each administrative change; the altered tables and refused changes go to ``tables_out``, or a fresh folder."""
    t = _tables(spark, root, [*INVESTIGATOR_TABLES, "cases", "evidence", "case_records", "users", "clues"])
    done = admin_plans.apply_admin_feed(t, read_table(spark, root, "admin_feed"))
    outcomes = cut_lineage(done.outcomes)
    publish.write_outputs(spark, done.tables | {"refused_changes": outcomes.where("outcome <> 'applied'")},
                          tables_out or fresh_dir(spark, "administration"))
    return outcomes


def actor_activity(spark: SparkSession, root: str) -> DataFrame:
    return feed.actor_activity(*_read(spark, root, "change_feed", "users"))


def guard_append_only(spark: SparkSession, root: str) -> DataFrame:
    (f,) = _read(spark, root, "change_feed")
    return feed.guard_append_only(f)


# --- input quality ---------------------------------------------------------

def _changes(spark: SparkSession, root: str) -> DataFrame:
    """The change feed as delivered; operators filter and de-duplicate what they use."""
    (f,) = _read(spark, root, "change_feed")
    return f


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def normalize_input(spark: SparkSession, root: str) -> DataFrame:
    return quality.normalize_input(_changes(spark, root))


def validate_intake(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_intake(_changes(spark, root))


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return quality.apply_defaults(_changes(spark, root))


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_columns(_changes(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(_changes(spark, root))


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    cases, links_ = _read(spark, root, "cases", "evidence_links")
    return quality.check_row_rules(cases, links_, _changes(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["persons", "users", "cases", "evidence", "custody_log",
                              "lab_requests", "suspects", "investigators"])
    return quality.check_unique(t, _changes(spark, root)).distinct()


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["persons", "investigators", "suspects", "cases", "assignments",
                              "evidence", "evidence_links", "clues", "custody_log", "lab_requests"])
    return quality.check_foreign_keys(t, _changes(spark, root)).distinct()


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root, ["cases", "evidence", "custody_log", "lab_requests", "suspects"])
    return quality.assign_keys(t, _changes(spark, root))


# --- audited edits -----------------------------------------------------------

AS_OF_EDITS = datetime(2026, 12, 1)


def _case_edits(spark: SparkSession, root: str) -> edits.EditResult:
    cases, f = _read(spark, root, "cases", "change_feed")
    return edits.edit_cases(cases, f)


def _evidence_edits(spark: SparkSession, root: str) -> edits.EditResult:
    evidence, f = _read(spark, root, "evidence", "change_feed")
    return edits.edit_evidence(evidence, f)


def edit_cases(spark: SparkSession, root: str) -> DataFrame:
    return _case_edits(spark, root).table


def case_before_images(spark: SparkSession, root: str) -> DataFrame:
    return _case_edits(spark, root).history


def status_change_log(spark: SparkSession, root: str) -> DataFrame:
    return _case_edits(spark, root).log


def case_status_trail(spark: SparkSession, root: str) -> DataFrame:
    return registers.case_status_trail(_case_edits(spark, root).log)


def latest_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return registers.latest_log_rows(_case_edits(spark, root).log, 100)


def case_edit_history(spark: SparkSession, root: str) -> DataFrame:
    return registers.case_edit_history(_case_edits(spark, root).history)


def case_status_as_of(spark: SparkSession, root: str) -> DataFrame:
    cases, f = _read(spark, root, "cases", "change_feed")
    r = edits.edit_cases(cases, f).decisions
    return resolve.as_of(cases, r, "case_id", AS_OF_EDITS, {"current_status": "status_as_of"},
                         {"current_status": "current_status"})


def edit_evidence(spark: SparkSession, root: str) -> DataFrame:
    return _evidence_edits(spark, root).table


def evidence_before_images(spark: SparkSession, root: str) -> DataFrame:
    return _evidence_edits(spark, root).history


def field_change_log(spark: SparkSession, root: str) -> DataFrame:
    return _evidence_edits(spark, root).log


def evidence_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return registers.evidence_audit_trail(_evidence_edits(spark, root).log)


def latest_evidence_changes(spark: SparkSession, root: str) -> DataFrame:
    return registers.latest_log_rows(_evidence_edits(spark, root).log, 100)


def evidence_status_as_of(spark: SparkSession, root: str) -> DataFrame:
    evidence, f = _read(spark, root, "evidence", "change_feed")
    r = edits.edit_evidence(evidence, f).decisions
    return resolve.as_of(evidence, r, "evidence_id", AS_OF_EDITS,
                         {"type": "type_as_of", "status": "status_as_of"},
                         {"type": "type", "status": "status"})


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    lab, evidence, f = _read(spark, root, "lab_requests", "evidence", "change_feed")
    return edits.update_rows(lab, evidence, f).table


def set_status(spark: SparkSession, root: str) -> DataFrame:
    lab, f = _read(spark, root, "lab_requests", "change_feed")
    return edits.set_status(lab, f)


def update_persons(spark: SparkSession, root: str) -> DataFrame:
    suspects, persons, f = _read(spark, root, "suspects", "persons", "change_feed")
    return edits.update_persons(suspects, persons, f).table


def suspect_before_images(spark: SparkSession, root: str) -> DataFrame:
    suspects, persons, f = _read(spark, root, "suspects", "persons", "change_feed")
    return edits.update_persons(suspects, persons, f).history


def guard_custody_lock(spark: SparkSession, root: str) -> DataFrame:
    custody_log, f = _read(spark, root, "custody_log", "change_feed")
    return edits.guard_custody_lock(custody_log, f)


# --- inserts and deletes -----------------------------------------------------


# --- loading and auditing ----------------------------------------------------

def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    return load.integrity_audit(_tables(spark, root, STORED_TABLES))


def load_case_tables(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """Load into the folder ``tables_out``, or a fresh one below the checkpoint root."""
    return load.load_case_tables(spark, root, tables_out or fresh_dir(spark, "load"))


# --- streams -------------------------------------------------------------------


# --- snapshots, publishing and whole-feed application ------------------------

def export_case_snapshot(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """Write the stored tables to ``tables_out``, or a fresh folder, and verify the read-back."""
    return snapshot.export_tables(spark, _tables(spark, root, STORED_TABLES),
                                  tables_out or fresh_dir(spark, "snapshot"))


def archive_cases(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """Rows moved and kept per table.

    The tables go to ``archive`` and ``working`` below ``tables_out``, or a fresh
    folder, and the archived cases that had to stay to ``held_back``.
    """
    out = tables_out or fresh_dir(spark, "archive")
    done = archive.archive_cases(_tables(spark, root, [*archive.BY_CASE, *archive.BY_EVIDENCE]))
    moved = publish.write_outputs(spark, done.moved, f"{out}/archive").withColumnRenamed("n_rows", "n_moved")
    kept = publish.write_outputs(spark, done.kept, f"{out}/working").withColumnRenamed("n_rows", "n_kept")
    done.held_back.write.parquet(f"{out}/held_back")
    return moved.join(kept, "table_name")


REPORT_TABLES = ["cases", "assignments", "evidence", "clues", "custody_log", "persons",
                 "evidence_links", "suspects", "lab_requests", "investigators"]


def publish_reports(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """Write the standing reports to ``tables_out``, or a fresh folder; rows written per report."""
    return publish.publish_reports(spark, _tables(spark, root, REPORT_TABLES),
                                   tables_out or fresh_dir(spark, "reports"))


def apply_change_feed(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """Apply the whole feed and write every output table to ``tables_out``, or a fresh folder; rows written per table."""
    t = _tables(spark, root, STORED_TABLES)
    outputs = publish.apply_change_feed(t, read_table(spark, root, "change_feed"))
    return publish.write_outputs(spark, outputs, tables_out or fresh_dir(spark, "applied"))


# --- people registered twice, and seals --------------------------------------

PERSON_TABLES = ["persons", "investigators", "suspects", "assignments", "evidence_links", "custody_log", "nominations"]


def case_involvement(spark: SparkSession, root: str) -> DataFrame:
    """Everyone involved in each case with all their roles."""
    return duplicates.case_involvement(_tables(spark, root, [*PERSON_TABLES, "evidence"]))


def merge_duplicate_persons(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """Merge people registered twice; one row per remaining person.

    Writes the seven tables with redirected references to ``tables_out``, or a
    fresh folder, beside ``merged`` (who was merged into whom) and ``kept_apart``
    (who was not, because a locked transfer names them).
    """
    out = tables_out or fresh_dir(spark, "merged-persons")
    done = duplicates.merge_duplicate_persons(_tables(spark, root, PERSON_TABLES))
    publish.write_outputs(spark, {**done.tables, "merged": done.merged, "kept_apart": done.kept_apart}, out)
    return duplicates.merged_profiles({n: spark.read.parquet(f"{out}/{n}") for n in PERSON_TABLES}, done.merged)


def seal_custody_log(spark: SparkSession, root: str, seals_out: str | None = None) -> DataFrame:
    """Seal every transfer and write the seals to ``seals_out``, or a fresh folder, for later checks."""
    out = seals_out or fresh_dir(spark, "seals")
    seals.seal_custody_log(read_table(spark, root, "custody_log")).write.parquet(out)
    return spark.read.parquet(out)


def build_row_versions(spark: SparkSession, root: str, tables_out: str | None = None) -> DataFrame:
    """All versions of cases, evidence and suspects with the period in which each held.

    Writes each table's versions with all their values to ``tables_out``, or a
    fresh folder; a suspect's versions include the values of the person.
    """
    out = tables_out or fresh_dir(spark, "row-versions")
    cases, evidence, suspects, persons, f = _read(spark, root, "cases", "evidence", "suspects", "persons", "change_feed")
    profiles = suspects.join(persons.dropDuplicates(["person_id"]), "person_id", "left")
    done = {
        "cases": versions.row_versions(cases, edits.edit_cases(cases, f).decisions, "case_id", edits.CASE_FIELDS),
        "evidence": versions.row_versions(evidence, edits.edit_evidence(evidence, f).decisions, "evidence_id", edits.EVIDENCE_FIELDS),
        "suspects": versions.row_versions(profiles, edits.update_persons(suspects, persons, f).decisions, "suspect_id",
                                          edits.PERSON_FIELDS + edits.SUSPECT_FIELDS),
    }
    publish.write_outputs(spark, done, out)
    listed = [spark.read.parquet(f"{out}/{name}").select(
        F.lit(name).alias("table_name"), F.col(df.columns[0]).alias("row_id"), "version", "change_id", "valid_from", "valid_to",
        F.col("current_status" if name == "cases" else "status").alias("status")) for name, df in done.items()]
    return listed[0].unionByName(listed[1]).unionByName(listed[2])
