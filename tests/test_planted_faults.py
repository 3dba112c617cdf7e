"""Loader, audit and stored-row checks find every fault planted in a small table folder.

All rows here are made up for the test.
"""

import datetime as dt

import pytest

from builders import table
from casework import schema as S
from casework.plans import queries as Q

D = dt.datetime


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("faulty"))
    rows = {
        "persons": [
            {"person_id": 1, "full_name": "Ada Noor", "cnic": "11111-1111111-1"},
            {"person_id": 2, "full_name": "Bel Khan", "cnic": "22222-2222222-2"},
            {"person_id": 3, "full_name": "Cal Shah", "cnic": "22222-2222222-2"},
            {"person_id": 4, "full_name": "Dee Rao", "cnic": "4444-44"},
            {"person_id": 5, "full_name": None, "cnic": "55555-5555555-5"},
            {"person_id": 6, "full_name": "Eve Lin", "cnic": "66666-6666666-6", "address": "x" * 300},
        ],
        "cases": [
            {"case_id": 1, "title": "Theft", "date_opened": D(2024, 1, 1), "current_status": "OPEN"},
            {"case_id": 2, "title": "Fraud", "date_opened": D(2024, 5, 1),
             "date_closed": D(2024, 4, 1), "current_status": "CLOSED"},
            {"case_id": 3, "title": "Arson", "date_opened": D(2024, 1, 1), "current_status": "open"},
            {"case_id": 4, "title": "Twin A", "date_opened": D(2024, 1, 1)},
            {"case_id": 4, "title": "Twin B", "date_opened": D(2024, 1, 2)},
        ],
        "users": [{"user_id": 1, "username": "ada", "role": "dba", "is_active": 1}],
        "investigators": [{"investigator_id": 1, "person_id": 1},
                          {"investigator_id": 2, "person_id": 99}],
        "suspects": [{"suspect_id": 1, "person_id": 4, "status": "ACTIVE"}],
        "evidence": [{"evidence_id": 1, "case_id": 1, "type": "OTHER"},
                     {"evidence_id": 2, "case_id": 77, "type": "OTHER"}],
        "evidence_links": [{"evidence_id": 1, "suspect_id": 1, "link_status": "EXONERATED"}],
        "custody_log": [{"transfer_id": 1, "evidence_id": 1, "transferred_from_id": 55,
                         "transferred_to_id": 1, "transfer_timestamp": D(2024, 2, 1)}],
        "assignments": [], "clues": [], "lab_requests": [], "change_feed": [],
    }
    for name, rs in rows.items():
        table(spark, name, rs).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def test_integrity_audit_counts_each_planted_fault(spark, faulty):
    got = {(r.table_name, r.rule): (r.n_rows, r.n_violations)
           for r in Q.integrity_audit(spark, faulty).collect()}
    assert got == {
        ("persons", "unique"): (2, 2), ("persons", "pattern"): (1, 1),
        ("persons", "required"): (1, 1), ("persons", "length"): (1, 1),
        ("cases", "row_rule"): (1, 1), ("cases", "enum"): (1, 1), ("cases", "unique"): (2, 2),
        ("investigators", "foreign_key"): (1, 1), ("evidence", "foreign_key"): (1, 1),
        ("evidence_links", "row_rule"): (1, 2), ("custody_log", "foreign_key"): (1, 1),
    }


def test_loader_quarantines_faults_and_their_children(spark, faulty):
    got = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined)
           for r in Q.load_case_tables(spark, faulty).collect()}
    assert got == {
        "persons": (6, 1, 5), "cases": (5, 1, 4), "users": (1, 1, 0),
        "investigators": (2, 1, 1), "suspects": (1, 0, 1), "evidence": (2, 1, 1),
        "assignments": (0, 0, 0), "evidence_links": (1, 0, 1), "clues": (0, 0, 0),
        "custody_log": (1, 0, 1), "lab_requests": (0, 0, 0),
    }
    assert list(S.STORED_TABLES) == list(got)


def test_stored_row_checks(spark, faulty):
    fk = {tuple(r) for r in Q.check_foreign_keys(spark, faulty).collect()}
    assert fk == {("stored", "investigators", "2", "person_id"),
                  ("stored", "evidence", "2", "case_id"),
                  ("stored", "custody_log", "1", "transferred_from_id")}
    uq = {tuple(r) for r in Q.check_unique(spark, faulty).collect()}
    assert uq == {("stored", "persons", "2", "cnic"), ("stored", "persons", "3", "cnic"),
                  ("stored", "cases", "4", "case_id")}
    rr = {tuple(r) for r in Q.check_row_rules(spark, faulty).collect()}
    assert rr == {("stored", "cases", "2", "closed_before_opened"),
                  ("stored", "evidence_links", "1,1", "exoneration_incomplete")}


def test_snapshot_round_trip_keeps_nulls_and_text(spark, faulty):
    got = {r.table_name: (r.rows_written, r.rows_source)
           for r in Q.export_case_snapshot(spark, faulty).collect()}
    assert got["persons"] == (6, 6) and got["custody_log"] == (1, 1)
