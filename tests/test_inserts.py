"""Inserts and registrations against one-change-at-a-time re-implementations."""

import threading

import builders
from builders import one_case, table
from casework.operators.clues import maintain_clues


def test_clues_are_added_and_deleted_in_change_order(spark):
    # The clues are made up for the test.
    stored = table(spark, "clues", [{"clue_id": 7, "case_id": 1, "description": "a"}, {"clue_id": 8, "case_id": 1, "description": "b"}])
    items = table(spark, "evidence", [{"evidence_id": 5, "case_id": 1, "type": "OTHER"}])

    def change(change_id, op, row_id=None, **values):
        return {"change_id": change_id, "target": "clues", "op": op, "row_id": row_id,
                "clue_values": values and tuple(values.get(f) for f in (
                    "case_id", "evidence_id", "description", "discovery_date", "recorded_by")) or None}

    changes = [change(1, "delete", 9),  # not there yet
               change(2, "add", case_id=1, evidence_id=5, description="  boot print ", discovery_date="2026-1-5", recorded_by=" "),
               change(2, "add", case_id=1, evidence_id=5, description="  boot print ", discovery_date="2026-1-5", recorded_by=" "),
               change(3, "add", case_id=2, description="no such case"), change(4, "add", case_id=1, description=" "),
               change(5, "add", case_id=1, evidence_id=6, description="no such item"),
               change(6, "add", case_id=1, description="bad date", discovery_date="2026-02-30"),
               change(7, "add", case_id=1, description="é" * 501), change(8, "add", case_id=1, description="glove"),
               change(9, "delete", 9), change(10, "delete", 9), change(11, "delete", 7), change(12, "edit", 8, description="x"),
               change(13, "delete")]
    done = maintain_clues(stored, one_case(spark), items, table(spark, "admin_feed", changes))
    assert sorted((r.clue_id, r.description) for r in done.clues.collect()) == [(8, "b"), (10, "glove")]
    assert sorted(r.change_id for r in done.refused.collect()) == [1, 3, 4, 5, 6, 7, 10, 12, 13]
    empty = maintain_clues(stored.limit(0), one_case(spark), items, table(spark, "admin_feed", changes[1:2]))
    assert [(r.clue_id, r.evidence_id, r.description, str(r.discovery_date), r.recorded_by) for r in empty.clues.collect()] == \
        [(1, 5, "boot print", "2026-01-05 00:00:00", None)]
