"""Audited bulk edits: cases, evidence, lab requests and suspects from a change feed.

Each operator decides every edit in change order (:mod:`casework.operators.resolve`)
and returns an :class:`EditResult`: the updated table, the before-images
(history), the audit log and the rejected changes with the broken rule.  A
rejected edit leaves no trace in any of them.  Log and history ids are
consecutive from 1 in change order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions import all_digits, byte_length, has_letter
from casework.operators.feed import LOCKED_TRANSFER_CODE
from casework.operators.quality import feed_values
from casework.operators.resolve import (before, final_rows, merged, number_accepted, resolve,
                                        stage_edits)
from casework.operators.scan import change_bucket, crowded_keys, max_before, number_in_order

STATUS_REASON = "Status changed"
# Account that database-side log rows are written under when logging twice.
SYSTEM_USER = "system"
# The two status-log reasons of the original system: the database trigger's row,
# then the edit form's row.
DUAL_STATUS_REASONS = ("Auto-logged by TRG_CASE_STATUS_AUDIT", "Status updated via Edit Case")
# Fields the edit form logged itself, after the database's rows, in its order.
DUAL_EVIDENCE_FIELDS = [("TYPE", "type"), ("STATUS", "status")]

#: Change ids that one task follows edit by edit when guessing which edits of a case are accepted.
GUESSED_AT_ONCE = 16_384

CASE_FIELDS = ["title", "description", "date_opened", "date_closed", "current_status"]
EVIDENCE_FIELDS = ["type", "description", "collected_by", "collection_date", "status"]
# Evidence fields whose changes are audited, in log order.
AUDITED_EVIDENCE_FIELDS = [("STATUS", "status"), ("TYPE", "type"), ("COLLECTED_BY", "collected_by")]
LAB_FIELDS = ["evidence_id", "analysis_type", "requested_by", "request_date", "status"]
PERSON_FIELDS = ["full_name", "cnic", "contact_number", "address"]
SUSPECT_FIELDS = ["threat_level", "status"]


@dataclass
class EditResult:
    table: DataFrame
    history: DataFrame | None
    log: DataFrame | None
    rejects: DataFrame
    decisions: DataFrame


def _edits(changes: DataFrame, target: str, key: str) -> DataFrame:
    """The target's edits (op exactly 'edit'), one per change id, values normalized."""
    v = feed_values(changes.where(F.col("op") == "edit"), target, by_row=True)
    return v.withColumnRenamed("row_id", key)


def _crowded_rows(changes: DataFrame, target: str) -> list:
    """The rows of the target that very many edits name."""
    return crowded_keys(changes.where((F.col("op") == "edit") & (F.col("target") == target)), "row_id")


def _date_bad(target: str):
    flags = [F.col(f"{f}__bad") for f in S.DATE_FIELDS[target]]
    out = F.lit(False)
    for fl in flags:
        out = out | fl
    return out


def _rejects(resolved: DataFrame, target: str, key: str) -> DataFrame:
    return (resolved.where(~F.col("_acc"))
            .select("change_id", F.lit(target).alias("target"), F.col(key).alias("row_id"),
                    F.col("_reason").alias("rule")))


# --- cases ---------------------------------------------------------------

def case_fault(d: DataFrame):
    title = merged("title")
    status = merged("current_status")
    return (F.when(title.isNull(), "title_missing")
            .when(all_digits(title), "title_digits")
            .when(byte_length(title) > 200, "title_length")
            .when(merged("date_opened").isNull(), "date_opened_missing")
            .when(status.isNull() & before("current_status").isNotNull(), "status_null")
            .when(status.isNotNull() & ~status.isin(S.CASE_STATUSES), "status_invalid")
            .when(merged("date_closed") < merged("date_opened"), "closed_before_opened"))


def _likely_case_edits(edits: DataFrame) -> DataFrame:
    """The edits that are accepted if each stretch of change ids starts from the stored case.

    Only what earlier edits can change for later ones is followed, in order:
    both dates, whether the status is NULL, and whether title and status are
    valid.  That settles long chains of edits that depend on one another.
    """
    title_ok = lambda c: F.coalesce(~all_digits(c) & (byte_length(c) <= 200), F.lit(False))
    status_ok = lambda c: c.isNull() | c.isin(S.CASE_STATUSES)
    sup = lambda f: F.col(f"{f}__sup")
    edit = F.struct(
        "change_id", sup("date_opened").alias("sets_opened"), F.col("date_opened").alias("opened"), sup("date_closed").alias("sets_closed"),
        F.col("date_closed").alias("closed"), sup("title").alias("sets_title"), title_ok(F.col("title")).alias("title"),
        sup("current_status").alias("sets_status"), status_ok(F.col("current_status")).alias("status"), F.col("current_status").isNull().alias("no_status"))
    stored = F.struct(
        F.col("_st_date_opened").alias("opened"), F.col("_st_date_closed").alias("closed"), title_ok(F.col("_st_title")).alias("title"),
        status_ok(F.col("_st_current_status")).alias("status"), F.col("_st_current_status").isNull().alias("no_status"),
        F.array().cast("array<bigint>").alias("accepted"))

    def step(row: Column, e: Column) -> Column:
        pick = lambda name, sets: F.when(e[sets], e[name]).otherwise(row[name])
        opened, closed, no_status = pick("opened", "sets_opened"), pick("closed", "sets_closed"), pick("no_status", "sets_status")
        accept = (pick("title", "sets_title") & pick("status", "sets_status") & opened.isNotNull()
                  & (closed.isNull() | (closed >= opened)) & (~no_status | row["no_status"]))
        after = F.struct(opened.alias("opened"), closed.alias("closed"), F.lit(True).alias("title"), F.lit(True).alias("status"),
                         no_status.alias("no_status"), F.concat(row["accepted"], F.array(e["change_id"])).alias("accepted"))
        return F.when(F.coalesce(accept, F.lit(False)), after).otherwise(row)

    runs = (edits.groupBy("case_id", change_bucket(width=GUESSED_AT_ONCE).alias("_stretch"))
            .agg(F.sort_array(F.collect_list(edit)).alias("edits"), F.first(stored).alias("stored")))
    return runs.select(F.explode(F.aggregate("edits", F.col("stored"), step)["accepted"]).alias("change_id"))


def resolve_case_edits(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """Every case edit of the feed with its decision and before/after values."""
    staged = stage_edits(_edits(changes, "cases", "case_id"), cases, "case_id", CASE_FIELDS)
    pre = (F.when(~F.col("_stored"), "unknown_key")
           .when(_date_bad("cases"), "bad_date"))
    return resolve(staged, "case_id", CASE_FIELDS, pre, case_fault, guess=_likely_case_edits,
                   crowded=_crowded_rows(changes, "cases"))


def case_history(resolved: DataFrame) -> DataFrame:
    """One before-image per accepted case edit, even one that changes nothing."""
    return (number_accepted(resolved, "history_id")
            .select("history_id", "case_id", before("title").alias("title"),
                    before("description").alias("description"),
                    before("date_opened").alias("date_opened"),
                    before("date_closed").alias("date_closed"),
                    before("current_status").alias("old_status"), "changed_at",
                    F.col("actor").alias("changed_by")))


def case_status_log(resolved: DataFrame, dual_log: bool = False,
                    system_user: str = SYSTEM_USER) -> DataFrame:
    """One status-log row per accepted edit whose status really changes (NULL-safe).

    With ``dual_log`` each such edit logs twice, as the original system did:
    first the database's own row under the system account, then the
    application's row under the acting user.
    """
    changed = resolved.where(F.col("_acc")
                             & ~merged("current_status").eqNullSafe(before("current_status")))
    writers = [F.struct(F.lit(0).alias("pos"), F.col("actor").alias("by"),
                        F.lit(STATUS_REASON).alias("reason"))]
    if dual_log:
        writers = [F.struct(F.lit(0).alias("pos"), F.lit(system_user).alias("by"),
                            F.lit(DUAL_STATUS_REASONS[0]).alias("reason")),
                   F.struct(F.lit(1).alias("pos"), F.col("actor").alias("by"),
                            F.lit(DUAL_STATUS_REASONS[1]).alias("reason"))]
    rows = changed.select("*", F.explode(F.array(*writers)).alias("_w")) \
        .withColumn("_pos", F.col("_w.pos"))
    return (number_accepted(rows, "log_id", ["_pos"])
            .select("log_id", "case_id", merged("current_status").alias("new_status"),
                    F.col("_w.by").alias("updated_by"), F.col("changed_at").alias("updated_at"),
                    F.col("_w.reason").alias("reason")))


def edit_cases(cases: DataFrame, changes: DataFrame, dual_log: bool = False,
               system_user: str = SYSTEM_USER) -> EditResult:
    """Apply case edits in change order; write history, status log and rejects."""
    r = resolve_case_edits(cases, changes)
    return EditResult(final_rows(cases, r, "case_id", CASE_FIELDS), case_history(r),
                      case_status_log(r, dual_log, system_user), _rejects(r, "cases", "case_id"), r)


# --- evidence ------------------------------------------------------------

def evidence_fault(d: DataFrame):
    status = merged("status")
    return (F.when(merged("type").isNull(), "type_missing")
            .when(byte_length(merged("type")) > 50, "type_length")
            .when(byte_length(merged("description")) > 500, "description_length")
            .when(byte_length(merged("collected_by")) > 100, "collected_by_length")
            .when(status.isNotNull() & ~status.isin(S.EVIDENCE_STATUSES), "status_invalid"))


def resolve_evidence_edits(evidence: DataFrame, changes: DataFrame) -> DataFrame:
    """Every evidence edit with its decision; the case and image never change."""
    staged = stage_edits(_edits(changes, "evidence", "evidence_id"), evidence, "evidence_id",
                         EVIDENCE_FIELDS, carry=["case_id"])
    pre = (F.when(~F.col("_stored"), "unknown_key")
           .when(_date_bad("evidence"), "bad_date"))
    return resolve(staged, "evidence_id", EVIDENCE_FIELDS, pre, evidence_fault,
                   crowded=_crowded_rows(changes, "evidence"))


def evidence_history(resolved: DataFrame) -> DataFrame:
    return (number_accepted(resolved, "history_id")
            .select("history_id", "evidence_id", F.col("_st_case_id").alias("case_id"),
                    before("type").alias("old_type"), before("description").alias("old_description"),
                    before("collected_by").alias("old_collected_by"),
                    before("collection_date").alias("old_collection_date"),
                    before("status").alias("old_status"), "changed_at",
                    F.col("actor").alias("changed_by")))


def evidence_field_log(resolved: DataFrame, dual_log: bool = False,
                       system_user: str = SYSTEM_USER) -> DataFrame:
    """One audit row per changed STATUS, TYPE or COLLECTED_BY of each accepted edit.

    With ``dual_log`` the database's rows (STATUS, TYPE, COLLECTED_BY under the
    system account) are followed by the application's rows (TYPE, STATUS under
    the acting user), as the original system wrote them.
    """
    plan = [(name, f, F.col("actor")) for name, f in AUDITED_EVIDENCE_FIELDS]
    if dual_log:
        plan = ([(name, f, F.lit(system_user)) for name, f in AUDITED_EVIDENCE_FIELDS]
                + [(name, f, F.col("actor")) for name, f in DUAL_EVIDENCE_FIELDS])
    entries = F.array(*[F.when(~merged(f).eqNullSafe(before(f)),
                               F.struct(F.lit(i).alias("pos"), F.lit(name).alias("field_changed"),
                                        before(f).alias("old_value"), merged(f).alias("new_value"),
                                        by.alias("changed_by")))
                        for i, (name, f, by) in enumerate(plan)])
    rows = (resolved.where("_acc")
            .select("change_id", "evidence_id", "changed_at",
                    F.explode(F.array_compact(entries)).alias("_e"))
            .select("*", F.col("_e.pos").alias("_pos")))
    return (number_in_order(rows, ["change_id", "_pos"], change_bucket(), out="log_id")
            .select("log_id", "evidence_id", "_e.field_changed", "_e.old_value", "_e.new_value",
                    "_e.changed_by", "changed_at"))


def edit_evidence(evidence: DataFrame, changes: DataFrame, dual_log: bool = False,
                  system_user: str = SYSTEM_USER) -> EditResult:
    """Apply evidence edits in change order; write history, field audit log and rejects."""
    r = resolve_evidence_edits(evidence, changes)
    return EditResult(final_rows(evidence, r, "evidence_id", EVIDENCE_FIELDS),
                      evidence_history(r), evidence_field_log(r, dual_log, system_user),
                      _rejects(r, "evidence", "evidence_id"), r)


# --- lab requests --------------------------------------------------------

def lab_fault(d: DataFrame):
    status = merged("status")
    return (F.when(merged("requested_by").isNull(), "requested_by_missing")
            .when(merged("analysis_type").isNull(), "analysis_type_missing")
            .when(byte_length(merged("requested_by")) > 100, "requested_by_length")
            .when(byte_length(merged("analysis_type")) > 100, "analysis_type_length")
            .when(status.isNotNull() & ~status.isin(S.LAB_STATUSES), "status_invalid"))


def update_rows(lab_requests: DataFrame, evidence: DataFrame, changes: DataFrame) -> EditResult:
    """Keyed update of lab requests: the last valid change to a key wins.

    Unknown keys are reported among the rejects (rule ``unknown_key``).
    """
    edits = _edits(changes, "lab_requests", "request_id")
    known_evidence = evidence.select(F.col("evidence_id").alias("_ev")).distinct() \
        .withColumn("_ev_ok", F.lit(True))
    edits = edits.join(known_evidence, edits["evidence_id"] == known_evidence["_ev"], "left") \
        .drop("_ev")
    staged = stage_edits(edits, lab_requests, "request_id", LAB_FIELDS)
    pre = (F.when(~F.col("_stored"), "unknown_key")
           .when(F.col("evidence_id").isNotNull() & F.col("_ev_ok").isNull(), "unknown_evidence")
           .when(_date_bad("lab_requests"), "bad_date"))
    r = resolve(staged, "request_id", LAB_FIELDS, pre, lab_fault, crowded=_crowded_rows(changes, "lab_requests"))
    return EditResult(final_rows(lab_requests, r, "request_id", LAB_FIELDS), None, None,
                      _rejects(r, "lab_requests", "request_id"), r)


def set_status(lab_requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply only the status of lab-request edits; final status and accepted count per request.

    Acceptance does not depend on earlier changes here, so the last accepted
    status per request is a partial ``max`` over (change_id, status).
    """
    edits = (_edits(changes, "lab_requests", "request_id")
             .where(F.col("status__sup"))
             .select("change_id", "request_id", "status"))
    known = lab_requests.select("request_id").distinct()
    accepted = (edits.join(known, "request_id", "left_semi")
                .where(F.col("status").isin(S.LAB_STATUSES)))
    last = (accepted.groupBy("request_id")
            .agg(F.max(F.struct("change_id", "status")).alias("_l"),
                 F.count(F.lit(1)).alias("n_accepted")))
    return (lab_requests.select("request_id", "status").join(last, "request_id", "left")
            .select("request_id",
                    F.when(F.col("_l").isNull(), F.col("status")).otherwise(F.col("_l.status"))
                    .alias("status"),
                    F.coalesce(F.col("n_accepted"), F.lit(0)).cast("long").alias("n_accepted")))


# --- suspects and their persons -----------------------------------------

def person_fault(d: DataFrame):
    name = merged("full_name")
    cnic = merged("cnic")
    return (F.when(name.isNull(), "name_missing")
            .when(byte_length(name) > 100, "name_length")
            .when(~has_letter(name), "name_no_letter")
            .when(cnic.isNull(), "cnic_missing")
            .when(~cnic.rlike(S.CNIC_PATTERN), "cnic_pattern")
            .when(byte_length(merged("contact_number")) > 20, "contact_length")
            .when(byte_length(merged("address")) > 255, "address_length")
            .when(merged("threat_level").isNotNull()
                  & ~merged("threat_level").isin(S.THREAT_LEVELS), "threat_invalid")
            .when(merged("status").isNotNull() & ~merged("status").isin(S.SUSPECT_STATUSES),
                  "status_invalid")
            .when(F.col("_cnic_taken"), "cnic_taken"))


def update_persons(suspects: DataFrame, persons: DataFrame, changes: DataFrame) -> EditResult:
    """Apply suspect edits to the person and the suspect row together.

    A changed national ID must be held by no other stored person and by no
    earlier accepted change of another person; this cross-key rule is part of
    the same fixpoint as the per-suspect state.
    """
    fields = PERSON_FIELDS + SUSPECT_FIELDS
    edits = _edits(changes, "suspects", "suspect_id")
    rows = (suspects.dropDuplicates(["suspect_id"]).select("suspect_id", "person_id",
                                                            "threat_level", "status")
            .join(persons.dropDuplicates(["person_id"]).withColumn("_pp", F.lit(True)),
                  "person_id", "left"))
    staged = (stage_edits(edits, rows.withColumn("has_person", F.coalesce(F.col("_pp"), F.lit(False))),
                          "suspect_id", fields, carry=["person_id", "has_person"])
              .withColumnRenamed("_st_person_id", "_person")
              .withColumn("_has_person", F.coalesce(F.col("_st_has_person"), F.lit(False)))
              .drop("_st_has_person"))
    holders = persons.where(F.col("cnic").isNotNull()).select(
        F.col("cnic").alias("_hc"), F.col("person_id").alias("_holder"))
    other_holder = (staged.select("change_id", "_person", "cnic")
                    .join(holders, F.col("cnic") == F.col("_hc"))
                    .where(F.col("_holder") != F.col("_person"))
                    .select("change_id").distinct().withColumn("_held", F.lit(True)))
    staged = staged.join(other_holder, "change_id", "left") \
        .withColumn("_held", F.coalesce(F.col("_held"), F.lit(False)))

    often_claimed = crowded_keys(edits, "cnic")

    def claims(d: DataFrame) -> DataFrame:
        changed = F.col("cnic__sup") & ~merged("cnic").eqNullSafe(before("cnic"))
        d = d.withColumn("_changes_cnic", changed & merged("cnic").isNotNull())
        claim = F.col("_acc") & F.col("_changes_cnic")
        d = d.withColumn("_ck", F.when(F.col("_changes_cnic"), merged("cnic")))
        d = max_before(d, "_ck", {"_pmax": F.when(claim, F.col("_person")), "_pneg": F.when(claim, -F.col("_person"))},
                       crowded=often_claimed)
        other_claim = ((F.col("_pmax").isNotNull() & (F.col("_pmax") != F.col("_person")))
                       | (F.col("_pneg").isNotNull() & (-F.col("_pneg") != F.col("_person"))))
        taken = F.col("_changes_cnic") & (F.col("_held") | other_claim)
        return d.withColumn("_cnic_taken", taken).drop("_ck", "_pmax", "_pneg", "_changes_cnic")

    pre = F.when(~F.col("_stored") | ~F.col("_has_person"), "unknown_key")
    r = resolve(staged, "suspect_id", fields, pre, person_fault, extra=claims, crowded=_crowded_rows(changes, "suspects"))
    final = final_rows(rows.drop("_pp"), r, "suspect_id", fields)
    history = (number_accepted(r, "history_id")
               .select("history_id", "suspect_id", before("threat_level").alias("old_threat_level"),
                       before("status").alias("old_status"), "changed_at",
                       F.col("actor").alias("changed_by")))
    table = final.select("suspect_id", "person_id", "full_name", "cnic", "contact_number",
                         "address", "threat_level", "status")
    return EditResult(table, history, None, _rejects(r, "suspects", "suspect_id"), r)


def person_rows(result: EditResult, persons: DataFrame) -> DataFrame:
    """The persons table after :func:`update_persons`: stored persons only, untouched ones kept."""
    changed = (result.table.select("person_id", *PERSON_FIELDS)
               .join(persons.select("person_id"), "person_id", "left_semi"))
    return (persons.join(changed.select("person_id"), "person_id", "left_anti")
            .unionByName(changed.select(*persons.columns)))


# --- custody lock ----------------------------------------------------------

def guard_custody_lock(custody_log: DataFrame, changes: DataFrame,
                       block_delete: bool = False) -> DataFrame:
    """Reject edits of locked transfers (stored locked, or locked by an earlier accepted edit).

    Only accepted edits change the flag, and every edit after the one that
    locks is rejected, so an edit is rejected exactly when the stored flag is
    'Y' or an earlier edit of the transfer supplied 'Y'.  Deletes are accepted,
    as the lock only guards updates, unless ``block_delete`` closes that gap.
    """
    ch = (feed_values(changes.where(F.col("op").isin("edit", "delete")), "custody_log")
          .select("change_id", "row_id", "op",
                  ((F.col("op") == "edit") & F.col("is_locked__sup")
                   & (F.col("is_locked") == "Y")).alias("_locks")))
    ch = max_before(ch, "row_id", {"_locked_before": F.col("_locks")})
    stored = (custody_log.select(F.col("transfer_id").alias("row_id"), "is_locked")
              .dropDuplicates(["row_id"]))
    d = ch.join(stored, "row_id", "left")
    locked = (F.coalesce(F.col("is_locked") == "Y", F.lit(False))
              | F.coalesce(F.col("_locked_before"), F.lit(False)))
    accepted = ~locked if block_delete else (F.col("op") == "delete") | ~locked
    return d.select("change_id", "row_id", "op", accepted.alias("accepted"),
                    F.when(~accepted, F.lit(LOCKED_TRANSFER_CODE)).cast("int").alias("code"))
