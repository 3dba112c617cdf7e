"""Periods of row versions, against asking at every instant which edit is in force; the rows built here are made up."""

import datetime as dt

from builders import T0, feed, one_case
from casework.operators import edits, versions
from casework.plans import queries as Q


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_late_edits_hold_only_until_a_later_change_takes_over(spark):
    edit = lambda i, status, minutes: (i, "cases", "edit", 1, {"current_status": status}, "admin.user", at(minutes))
    changes = feed(spark, [edit(1, "CLOSED", 10), edit(2, "OPEN", 30), edit(3, "CLOSED", 20), edit(4, "no such status", 5), edit(5, "OPEN", 40)])
    cases = one_case(spark)
    rows = versions.row_versions(cases, edits.edit_cases(cases, changes).decisions, "case_id", edits.CASE_FIELDS)
    got = [(r.version, r.change_id, r.valid_from, r.valid_to, r.current_status, r.title) for r in rows.orderBy("version").collect()]
    title = "Robbery at Mill Road"
    assert got == [(1, None, None, at(10), "OPEN", title), (2, 1, at(10), at(20), "CLOSED", title),
                   (3, 3, at(20), at(40), "CLOSED", title), (4, 5, at(40), None, "OPEN", title)]


def test_versions_agree_with_the_status_at_an_instant(spark, sf001):
    rows = Q.build_row_versions(spark, sf001).collect()
    assert len({(r.table_name, r.row_id, r.version) for r in rows}) == len(rows)
    chains = {}
    for r in sorted(rows, key=lambda r: (r.table_name, r.row_id, r.version)):
        chains.setdefault((r.table_name, r.row_id), []).append(r)
    for chain in chains.values():
        assert [r.version for r in chain] == list(range(1, len(chain) + 1))
        assert chain[0].valid_from is None and chain[-1].valid_to is None
        assert all(a.valid_to == b.valid_from for a, b in zip(chain, chain[1:]))
    now = Q.AS_OF_EDITS
    held = {r.row_id: (r.status, r.change_id) for r in rows if r.table_name == "cases"
            and (r.valid_from is None or r.valid_from <= now) and (r.valid_to is None or now < r.valid_to)}
    assert held == {r.case_id: (r.status_as_of, r.last_change_id) for r in Q.case_status_as_of(spark, sf001).collect()}
