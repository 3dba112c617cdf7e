"""The fixpoint resolution of edits equals a plain one-change-at-a-time fold."""

from casework.operators import edits
from casework.sources import read_table
from sequential import fold_case_edits


def test_case_edits_equal_sequential_fold(spark, sf001):
    cases = read_table(spark, sf001, "cases")
    feed = read_table(spark, sf001, "change_feed")
    res = edits.edit_cases(cases, feed)
    state, accepted, history, log = fold_case_edits(cases.toPandas(), feed.toPandas())
    got_acc = sorted(r.change_id for r in res.decisions.where("_acc").collect())
    assert got_acc == sorted(accepted)
    final = {r.case_id: (r.title, r.description, r.date_opened, r.date_closed, r.current_status)
             for r in res.table.collect()}
    want = {k: (v["title"], v["description"], v["date_opened"], v["date_closed"],
                v["current_status"]) for k, v in state.items()}
    assert final == want
    got_log = [(r.case_id, r.new_status) for r in res.log.orderBy("log_id").collect()]
    assert got_log == [(k, s) for _, k, s in log]
    got_hist = [(r.case_id, r.title, r.old_status)
                for r in res.history.orderBy("history_id").collect()]
    assert got_hist == [(k, t, s) for _, k, t, s in history]
    ids = [r.history_id for r in res.history.orderBy("history_id").collect()]
    assert ids == list(range(1, len(ids) + 1))


def test_suspect_edits_equal_sequential_fold(spark, sf001):
    from sequential import fold_suspect_edits
    suspects = read_table(spark, sf001, "suspects")
    persons = read_table(spark, sf001, "persons")
    feed = read_table(spark, sf001, "change_feed")
    res = edits.update_persons(suspects, persons, feed)
    state, accepted = fold_suspect_edits(suspects.toPandas(), persons.toPandas(), feed.toPandas())
    got_acc = sorted(r.change_id for r in res.decisions.where("_acc").collect())
    assert got_acc == sorted(accepted)
    final = {r.suspect_id: (r.full_name, r.cnic, r.contact_number, r.address, r.threat_level,
                            r.status) for r in res.table.collect() if r.suspect_id in state}
    want = {k: (v["full_name"], v["cnic"], v["contact_number"], v["address"], v["threat_level"],
                v["status"]) for k, v in state.items()}
    assert final == want


def test_case_status_as_of_equals_sequential_fold(spark, sf001):
    import datetime as dt

    import pandas as pd

    import sequential
    from casework.plans import queries as Q
    cases = read_table(spark, sf001, "cases")
    feed = read_table(spark, sf001, "change_feed")
    stored = cases.toPandas()
    fold_case_edits(stored, feed.toPandas())
    at = dt.datetime(2026, 12, 1)
    want = {int(r.case_id): (r.current_status, None) for r in stored.itertuples(index=False)}
    for change_id in sorted(sequential.RESULTS):
        key, when, row = sequential.RESULTS[change_id]
        if pd.Timestamp(when).to_pydatetime() <= at:
            want[key] = (row["current_status"], change_id)
    got = {r.case_id: (r.status_as_of, r.last_change_id)
           for r in Q.case_status_as_of(spark, sf001).collect()}
    assert got == want


def test_lab_request_updates_equal_sequential_fold(spark, sf001):
    import pandas as pd

    from sequential import LAB, norm_text, parse_date
    lab = read_table(spark, sf001, "lab_requests")
    evidence = read_table(spark, sf001, "evidence")
    feed = read_table(spark, sf001, "change_feed")
    fields = ["evidence_id", "analysis_type", "requested_by", "request_date", "status"]
    state = {int(r.request_id): {f: (None if pd.isna(getattr(r, f)) else getattr(r, f))
                                 for f in fields}
             for r in lab.toPandas().itertuples(index=False)}
    for row in state.values():
        if row["request_date"] is not None:
            row["request_date"] = pd.Timestamp(row["request_date"]).to_pydatetime()
    known_evidence = set(int(x) for x in evidence.toPandas().evidence_id)
    f = feed.toPandas()
    edits_ = f[(f.target == "lab_requests") & (f.op == "edit")].drop_duplicates("change_id")
    for r in edits_.sort_values("change_id").itertuples(index=False):
        if r.row_id is None or pd.isna(r.row_id) or int(r.row_id) not in state:
            continue
        v = r.lab_values.asDict() if r.lab_values is not None else {}
        new = dict(state[int(r.row_id)])
        if v.get("evidence_id") is not None:
            if v["evidence_id"] not in known_evidence:
                continue
            new["evidence_id"] = v["evidence_id"]
        bad = False
        if v.get("request_date") is not None:
            new["request_date"], bad = parse_date(v["request_date"])
        if bad:
            continue
        for fld in ("analysis_type", "requested_by", "status"):
            if v.get(fld) is not None:
                new[fld] = norm_text(v[fld], False)
        if new["requested_by"] is None or new["analysis_type"] is None:
            continue
        if new["status"] is not None and new["status"] not in LAB:
            continue
        state[int(r.row_id)] = new
    got = {r.request_id: tuple(getattr(r, f2) for f2 in fields)
           for r in edits.update_rows(lab, evidence, feed).table.collect()}
    assert got == {k: tuple(v[f2] for f2 in fields) for k, v in state.items()}


def test_evidence_edits_and_field_log_equal_sequential_fold(spark, sf001):
    from sequential import EVIDENCE_FIELDS, fold_evidence_edits
    evidence = read_table(spark, sf001, "evidence")
    feed = read_table(spark, sf001, "change_feed")
    state, n_history, log, _ = fold_evidence_edits(evidence.toPandas(), feed.toPandas())
    res = edits.edit_evidence(evidence, feed)
    got = {r.evidence_id: tuple(getattr(r, f) for f in EVIDENCE_FIELDS) for r in res.table.collect()}
    assert got == {k: tuple(v[f] for f in EVIDENCE_FIELDS) for k, v in state.items()}
    assert res.history.count() == n_history
    got_log = [(r.evidence_id, r.field_changed, r.old_value, r.new_value)
               for r in res.log.orderBy("log_id").collect()]
    assert got_log == log


def test_evidence_status_as_of_equals_sequential_fold(spark, sf001):
    import datetime as dt

    import pandas as pd

    from casework.plans import queries as Q
    from sequential import fold_evidence_edits
    evidence = read_table(spark, sf001, "evidence")
    stored = evidence.toPandas()
    _, _, _, results = fold_evidence_edits(stored, read_table(spark, sf001, "change_feed").toPandas())
    at = dt.datetime(2026, 12, 1)
    want = {int(r.evidence_id): (r.type, None if pd.isna(r.status) else r.status, None)
            for r in stored.itertuples(index=False)}
    for change_id in sorted(results):
        key, when, row = results[change_id]
        if pd.Timestamp(when).to_pydatetime() <= at:
            want[key] = (row["type"], row["status"], change_id)
    got = {r.evidence_id: (r.type_as_of, r.status_as_of, r.last_change_id)
           for r in Q.evidence_status_as_of(spark, sf001).collect()}
    assert got == want
