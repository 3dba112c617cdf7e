"""Random edit feeds: the fixpoint resolution always equals the one-at-a-time fold.

Feeds are generated with many state-dependent rejections (closing dates before
opening dates, blank statuses, invalid titles), so acceptance decisions chain.
All values are made up for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import cases, feed
from casework.operators import edits
from sequential import fold_case_edits

TITLES = [None, "Theft at Dock", "123", "", "  Padded  ", "x" * 201]
DATES = [None, "2025-01-01", "2025-06-01", "2024-12-31", "2025-2-30", "", "2025-03-15 10:00:00"]
STATUSES = [None, "OPEN", "CLOSED", "PENDING", "", " OPEN", "BOGUS"]

edit = st.tuples(st.sampled_from([1, 2, 3, 9]), st.sampled_from(TITLES), st.sampled_from(DATES),
                 st.sampled_from(DATES), st.sampled_from(STATUSES))


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(edit, min_size=1, max_size=30))
def test_random_case_feeds_match_sequential_fold(spark, changes):
    stored = cases(spark, [
        {"case_id": 1, "title": "One", "date_opened": dt.datetime(2025, 3, 1), "current_status": "OPEN"},
        {"case_id": 2, "title": "Two", "date_opened": dt.datetime(2025, 1, 1),
         "date_closed": dt.datetime(2025, 5, 1), "current_status": "CLOSED"},
        {"case_id": 3, "title": "Three", "date_opened": dt.datetime(2025, 2, 1)},
    ])
    rows = [(i + 1, "cases", "edit", key,
             {"title": t, "date_opened": o, "date_closed": c, "current_status": s})
            for i, (key, t, o, c, s) in enumerate(changes)]
    f = feed(spark, rows)
    res = edits.edit_cases(stored, f)
    state, accepted, history, log = fold_case_edits(stored.toPandas(), f.toPandas())
    assert sorted(r.change_id for r in res.decisions.where("_acc").collect()) == sorted(accepted)
    final = {r.case_id: (r.title, r.date_opened, r.date_closed, r.current_status)
             for r in res.table.collect()}
    assert final == {k: (v["title"], v["date_opened"], v["date_closed"], v["current_status"])
                     for k, v in state.items()}
    assert [(r.case_id, r.new_status) for r in res.log.orderBy("log_id").collect()] == \
        [(k, s) for _, k, s in log]
