"""Declared schemas and integrity rules of the case-management tables.

Every table is read with an explicit ``StructType`` (never inferred) and its
rules — required columns, byte limits, allowed values, keys and references —
are declared here once, as data, so the loaders, the checks and the change
operators all enforce the same thing.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Column types of the stored tables.  Dates carry a time of day, so both DATE
# and TIMESTAMP columns are timestamps without time zone.
SCHEMAS: dict[str, T.StructType] = {
    "persons": _struct(("person_id", L), ("full_name", S), ("cnic", S),
                       ("contact_number", S), ("address", S)),
    "investigators": _struct(("investigator_id", L), ("person_id", L), ("batch_no", S),
                             ("rank", S), ("department", S)),
    "suspects": _struct(("suspect_id", L), ("person_id", L), ("threat_level", S), ("status", S)),
    "cases": _struct(("case_id", L), ("title", S), ("description", S), ("date_opened", TS),
                     ("date_closed", TS), ("current_status", S)),
    "assignments": _struct(("case_id", L), ("investigator_id", L), ("role", S),
                           ("assigned_date", TS), ("assigned_by", S)),
    "evidence": _struct(("evidence_id", L), ("case_id", L), ("type", S), ("description", S),
                        ("collected_by", S), ("collection_date", TS), ("status", S), ("image", S)),
    "evidence_links": _struct(("evidence_id", L), ("suspect_id", L), ("link_reason", S),
                              ("linked_by", S), ("linked_at", TS), ("link_status", S),
                              ("exoneration_reason", S), ("exoneration_date", TS)),
    "clues": _struct(("clue_id", L), ("case_id", L), ("evidence_id", L), ("description", S),
                     ("discovery_date", TS), ("recorded_by", S)),
    "custody_log": _struct(("transfer_id", L), ("evidence_id", L), ("transferred_from_id", L),
                           ("transferred_to_id", L), ("transfer_timestamp", TS),
                           ("access_type", S), ("reason", S), ("signature_proof", S),
                           ("is_locked", S)),
    "lab_requests": _struct(("request_id", L), ("evidence_id", L), ("state_id", L),
                            ("requested_by", S), ("request_date", TS), ("analysis_type", S),
                            ("revision_number", I), ("status", S)),
    "users": _struct(("user_id", L), ("username", S), ("role", S), ("full_name", S),
                     ("is_active", I)),
    "case_records": _struct(("record_id", L), ("case_id", L), ("record_type", S),
                            ("record_date", TS), ("prepared_by", S), ("description", S),
                            ("status", S)),
    "nominations": _struct(("nomination_id", L), ("case_id", L), ("person_id", L),
                           ("nominated_by", S), ("nomination_date", TS), ("role_in_case", S),
                           ("dissemination_status", S)),
    "physical_states": _struct(("state_id", L), ("evidence_id", L), ("measurement_date", TS),
                               ("quantity_remaining", T.DoubleType()), ("visual_condition", S),
                               ("degradation_notes", S), ("measured_by", S),
                               ("photo_proof_path", S)),
    "case_status_log": _struct(("log_id", L), ("case_id", L), ("new_status", S),
                               ("updated_by", S), ("updated_at", TS), ("reason", S)),
    "evidence_audit_log": _struct(("log_id", L), ("evidence_id", L), ("field_changed", S),
                                  ("old_value", S), ("new_value", S), ("changed_by", S),
                                  ("changed_at", TS)),
    "cases_history": _struct(("history_id", L), ("case_id", L), ("title", S),
                             ("description", S), ("date_opened", TS), ("date_closed", TS),
                             ("old_status", S), ("changed_at", TS), ("changed_by", S)),
    "evidence_history": _struct(("history_id", L), ("evidence_id", L), ("case_id", L),
                                ("old_type", S), ("old_description", S),
                                ("old_collected_by", S), ("old_collection_date", TS),
                                ("old_status", S), ("changed_at", TS), ("changed_by", S)),
    "suspects_history": _struct(("history_id", L), ("suspect_id", L), ("old_threat_level", S),
                                ("old_status", S), ("changed_at", TS), ("changed_by", S)),
}

# The change feed: one after-image struct per target table; dates arrive as typed text.
CASE_VALUES = _struct(("title", S), ("description", S), ("date_opened", S),
                      ("date_closed", S), ("current_status", S))
EVIDENCE_VALUES = _struct(("case_id", L), ("type", S), ("description", S),
                          ("collected_by", S), ("collection_date", S), ("status", S))
CUSTODY_VALUES = _struct(("evidence_id", L), ("transferred_from_id", L),
                         ("transferred_to_id", L), ("transfer_timestamp", S),
                         ("access_type", S), ("reason", S), ("is_locked", S))
SUSPECT_VALUES = _struct(("full_name", S), ("cnic", S), ("contact_number", S),
                         ("address", S), ("threat_level", S), ("status", S))
LAB_VALUES = _struct(("evidence_id", L), ("analysis_type", S), ("requested_by", S),
                     ("request_date", S), ("status", S))

SCHEMAS["change_feed"] = T.StructType(
    [T.StructField(n, t, True) for n, t in (
        ("change_id", L), ("changed_at", TS), ("actor", S), ("op", S), ("target", S),
        ("row_id", L), ("case_values", CASE_VALUES), ("evidence_values", EVIDENCE_VALUES),
        ("custody_values", CUSTODY_VALUES), ("suspect_values", SUSPECT_VALUES),
        ("lab_values", LAB_VALUES))])

# The administrative feed has the same head and its own after-images.
SCHEMAS["admin_feed"] = T.StructType(
    SCHEMAS["change_feed"].fields[:6] + [T.StructField(n, t, True) for n, t in (
        ("investigator_values", _struct(("full_name", S), ("cnic", S), ("contact_number", S),
                                        ("address", S), ("rank", S), ("department", S),
                                        ("batch_no", S))),
        ("clue_values", _struct(("case_id", L), ("evidence_id", L), ("description", S),
                                ("discovery_date", S), ("recorded_by", S))),
        ("record_values", _struct(("case_id", L), ("record_type", S), ("prepared_by", S),
                                  ("record_date", S), ("description", S), ("status", S))),
        ("nomination_values", _struct(("case_id", L), ("person_id", L), ("nominated_by", S),
                                      ("nomination_date", S), ("role_in_case", S),
                                      ("dissemination_status", S))),
        ("user_values", _struct(("username", S), ("full_name", S), ("role", S),
                                ("is_active", L))))])

# Which after-image struct of the change feed belongs to which target table.
VALUES_OF_TARGET = {
    "cases": "case_values",
    "evidence": "evidence_values",
    "custody_log": "custody_values",
    "suspects": "suspect_values",
    "lab_requests": "lab_values",
}

# The eleven stored tables, parents before children (foreign-key depth order).
STORED_TABLES = ["persons", "cases", "users", "investigators", "suspects", "evidence",
                 "assignments", "evidence_links", "clues", "custody_log", "lab_requests"]

# Primary keys; two are composite.
PRIMARY_KEYS: dict[str, list[str]] = {
    "persons": ["person_id"], "investigators": ["investigator_id"],
    "suspects": ["suspect_id"], "cases": ["case_id"],
    "assignments": ["case_id", "investigator_id"], "evidence": ["evidence_id"],
    "evidence_links": ["evidence_id", "suspect_id"], "clues": ["clue_id"],
    "custody_log": ["transfer_id"], "lab_requests": ["request_id"], "users": ["user_id"],
    "case_records": ["record_id"], "nominations": ["nomination_id"],
    "case_status_log": ["log_id"], "evidence_audit_log": ["log_id"],
    "cases_history": ["history_id"], "evidence_history": ["history_id"],
    "suspects_history": ["history_id"],
}

# Single-column unique constraints besides the primary keys.
UNIQUE_COLUMNS: dict[str, list[str]] = {
    "persons": ["cnic"], "investigators": ["person_id"], "suspects": ["person_id"],
    "users": ["username"],
}

# NOT NULL columns of the stored tables.
REQUIRED: dict[str, list[str]] = {
    "persons": ["person_id", "full_name", "cnic"],
    "investigators": ["investigator_id", "person_id"],
    "suspects": ["suspect_id", "person_id"],
    "cases": ["case_id", "title", "date_opened"],
    "assignments": ["case_id", "investigator_id"],
    "evidence": ["evidence_id", "case_id", "type"],
    "evidence_links": ["evidence_id", "suspect_id"],
    "clues": ["clue_id", "case_id", "description"],
    "custody_log": ["transfer_id", "evidence_id", "transferred_to_id", "transfer_timestamp"],
    "lab_requests": ["request_id", "evidence_id", "requested_by", "analysis_type"],
    "users": ["user_id", "username", "role"],
}

# Maximum length in UTF-8 bytes of the bounded text columns.
BYTE_LIMITS: dict[str, dict[str, int]] = {
    "persons": {"full_name": 100, "cnic": 15, "contact_number": 20, "address": 255},
    "investigators": {"batch_no": 20, "rank": 50, "department": 100},
    "suspects": {"status": 30},
    "cases": {"title": 200, "current_status": 30},
    "assignments": {"role": 50, "assigned_by": 100},
    "evidence": {"type": 50, "description": 500, "collected_by": 100, "status": 30,
                 "image": 500},
    "evidence_links": {"link_reason": 500, "linked_by": 100, "link_status": 30,
                       "exoneration_reason": 500},
    "clues": {"description": 1000, "recorded_by": 100},
    "custody_log": {"access_type": 30, "reason": 500, "signature_proof": 500, "is_locked": 1},
    "lab_requests": {"requested_by": 100, "analysis_type": 100, "status": 30},
    "users": {"username": 50, "role": 20, "full_name": 100},
    "case_records": {"record_type": 50, "prepared_by": 100},
    "nominations": {"nominated_by": 100, "role_in_case": 100},
}

# Allowed values of the enumerated columns (case-sensitive; NULL always passes).
CASE_STATUSES = ["OPEN", "CLOSED", "PENDING", "ARCHIVED"]
EVIDENCE_STATUSES = ["COLLECTED", "IN_LAB", "ANALYZED", "ARCHIVED", "DISPOSED"]
THREAT_LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL"]
SUSPECT_STATUSES = ["ACTIVE", "CLEARED", "ARRESTED", "RELEASED"]
LINK_STATUSES = ["ACTIVE", "EXONERATED", "PENDING"]
ACCESS_TYPES = ["TRANSFER", "ANALYSIS", "RE-EXAMINATION", "RETURN", "DISPOSAL"]
LOCK_FLAGS = ["Y", "N"]
LAB_STATUSES = ["PENDING", "IN_PROGRESS", "COMPLETED", "REJECTED"]
RECORD_STATUSES = ["DRAFT", "FINAL", "ARCHIVED"]
DISSEMINATION_STATUSES = ["PENDING", "APPROVED", "REJECTED", "DISSEMINATED"]
USER_ROLES = ["dba", "supervisor", "investigator", "lab_tech", "legal"]

ENUMS: dict[str, dict[str, list[str]]] = {
    "suspects": {"threat_level": THREAT_LEVELS, "status": SUSPECT_STATUSES},
    "cases": {"current_status": CASE_STATUSES},
    "evidence": {"status": EVIDENCE_STATUSES},
    "evidence_links": {"link_status": LINK_STATUSES},
    "custody_log": {"access_type": ACCESS_TYPES, "is_locked": LOCK_FLAGS},
    "lab_requests": {"status": LAB_STATUSES},
    "users": {"role": USER_ROLES},
    "case_records": {"status": RECORD_STATUSES},
    "nominations": {"dissemination_status": DISSEMINATION_STATUSES},
}

# National identity number: five digits, seven digits, one digit (ASCII only).
CNIC_PATTERN = r"^[0-9]{5}-[0-9]{7}-[0-9]\z"

# Foreign keys of the stored tables: (child, column, parent, parent column).
# The lab request's physical-state reference is not checked: that table is not stored.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("investigators", "person_id", "persons", "person_id"),
    ("suspects", "person_id", "persons", "person_id"),
    ("assignments", "case_id", "cases", "case_id"),
    ("assignments", "investigator_id", "investigators", "investigator_id"),
    ("evidence", "case_id", "cases", "case_id"),
    ("evidence_links", "evidence_id", "evidence", "evidence_id"),
    ("evidence_links", "suspect_id", "suspects", "suspect_id"),
    ("clues", "case_id", "cases", "case_id"),
    ("clues", "evidence_id", "evidence", "evidence_id"),
    ("custody_log", "evidence_id", "evidence", "evidence_id"),
    ("custody_log", "transferred_from_id", "persons", "person_id"),
    ("custody_log", "transferred_to_id", "persons", "person_id"),
    ("lab_requests", "evidence_id", "evidence", "evidence_id"),
]

# Defaults that a new row receives for a field it did not supply.  ``None`` as a
# text default marks a clock default: the change's own time.
TEXT_DEFAULTS: dict[str, dict[str, str]] = {
    "cases": {"current_status": "OPEN"},
    "evidence": {"status": "COLLECTED"},
    "custody_log": {"is_locked": "N"},
    "suspects": {"status": "ACTIVE"},
    "lab_requests": {"status": "PENDING", "revision_number": "1"},
}
TIME_DEFAULTS: dict[str, list[str]] = {
    "cases": ["date_opened"],
    "custody_log": ["transfer_timestamp"],
    "lab_requests": ["request_date"],
}

# Fields of the change feed that are typed dates.
DATE_FIELDS: dict[str, list[str]] = {
    "cases": ["date_opened", "date_closed"],
    "evidence": ["collection_date"],
    "custody_log": ["transfer_timestamp"],
    "lab_requests": ["request_date"],
    "suspects": [],
}

# Free-text fields that lose surrounding white space on input (titles, descriptions,
# person names, national IDs); other text is kept exactly, apart from blank -> NULL.
STRIPPED_FIELDS = {"title", "description", "full_name", "cnic"}
