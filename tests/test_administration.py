"""Administrative jobs against a fold over the same rows, one change at a time."""

import random

import pytest

from admin_fold import run
from casework import schema as S
from casework.operators import administration, feed
from casework.operators.investigators import investigator_profiles, maintain_investigators
from casework.plans.administration import apply_admin_feed
from casework.sources import read_table

TABLES = ["case_records", "nominations", "users", "clues", "investigators", "persons", "suspects", "cases", "evidence",
          "assignments", "custody_log"]


def plain(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark, sf001, odd):
    root = sf001 if request.param == "sf0.01" else odd
    t = {n: read_table(spark, root, n) for n in [*TABLES, "admin_feed"]}
    rows = {n: plain(df) for n, df in t.items()}
    return t, rows


def compare(done, table, fold, outcomes, feed):
    def ordered(rows):
        return sorted(rows, key=str)

    assert ordered(plain(done.table)) == ordered([{c: r.get(c) for c in done.table.columns} for r in fold.rows[table].values()])
    own = {c["change_id"] for c in feed if c["target"] == table}
    want = {k: v for k, v in outcomes.items() if v is not None and k in own}
    assert {r.change_id: r.row_id for r in done.applied.collect()} == want
    assert sorted(r.change_id for r in done.refused.collect()) == sorted(own - set(want))


def test_each_table_equals_the_fold(stored):
    t, rows = stored
    jobs = {"case_records": lambda f: administration.maintain_case_records(t["case_records"], t["cases"], f),
            "nominations": lambda f: administration.maintain_nominations(t["nominations"], t["cases"], t["persons"], f),
            "users": lambda f: administration.maintain_users(t["users"], f)}
    for table, job in jobs.items():
        own = [c for c in rows["admin_feed"] if c["target"] == table]
        fold, outcomes = run(rows, own)
        compare(job(t["admin_feed"]), table, fold, outcomes, own)
        assert sum(v is not None for v in outcomes.values()) > 5


def test_investigators_equal_the_fold(stored):
    t, rows = stored
    own = [c for c in rows["admin_feed"] if c["target"] == "investigators"]
    fold, outcomes = run(rows, own)
    done = maintain_investigators(t, t["admin_feed"])
    check_investigators(done, fold, outcomes)


def test_the_whole_feed_equals_the_fold(stored):
    t, rows = stored
    judged = {r.change_id: r.reason for r in feed.authorize_requests(
        feed.dedupe_feed(t["admin_feed"]), t["users"], feed.ADMIN_PERMISSIONS).collect()}
    fold, done = run(rows, rows["admin_feed"], {c for c, reason in judged.items() if reason == "allowed"})
    got = apply_admin_feed(t, t["admin_feed"])
    target = {c["change_id"]: c["target"] for c in rows["admin_feed"]}
    want = [(c, target[c], judged[c] if judged[c] != "allowed" else "invalid" if row is None else "applied", row) for c, row in done.items()]
    assert sorted(map(tuple, got.outcomes.collect())) == sorted(want, key=lambda r: r[0])
    for name, table in got.tables.items():
        assert sorted(plain(table), key=str) == sorted([{c: r.get(c) for c in table.columns} for r in fold.rows[name].values()], key=str), name


def check_investigators(done, fold, outcomes):
    assert {r.change_id: r.row_id for r in done.applied.collect()} == {k: v for k, v in outcomes.items() if v is not None}
    people = fold.rows["persons"]
    assert sorted(plain(done.persons), key=str) == sorted(people.values(), key=str)
    got = investigator_profiles(done)
    want = [{c: (people.get(r["person_id"], {}) | r).get(c) for c in got.columns} for r in fold.rows["investigators"].values()]
    assert sorted(plain(got), key=str) == sorted(want, key=str)


def test_national_ids_are_released_and_claimed_again(spark):
    """Random made-up feeds over few national IDs, so that most changes depend on earlier ones."""
    for seed in range(2):
        pick = random.Random(seed)
        cnic = lambda: f"11111-000000{pick.randint(0, 5)}-1"
        t = {n: [] for n in TABLES} | {"persons": [
            {"person_id": k, "full_name": f"P{k}", "cnic": f"11111-000000{k}-1", "contact_number": None, "address": None} for k in (1, 2, 3)]}
        t["persons"][2]["full_name"] = None
        t["investigators"] = [{"investigator_id": k, "person_id": k + 1, "batch_no": None, "rank": None, "department": None} for k in (1, 2, 7)]
        t["assignments"] = [{"case_id": 1, "investigator_id": 9}]
        t["suspects"] = [{"suspect_id": 1, "person_id": 6}]
        changes = []
        for i in range(40):
            op = pick.choice(["add", "edit", "edit", "delete"])
            values = {f: None for f in ("full_name", "cnic", "contact_number", "address", "rank", "department", "batch_no")}
            values |= {"cnic": cnic()} if op == "add" or pick.random() < 0.7 else {}
            values |= {"full_name": pick.choice(["Ann", "  Bo ", "42"])} if op == "add" or pick.random() < 0.4 else {}
            changes.append({"change_id": 10 * i + pick.randint(0, 9), "op": op, "target": "investigators", "actor": "x",
                         "row_id": None if op == "add" else pick.randint(1, 14), "investigator_values": None if op == "delete" else values})
        fold, outcomes = run(t, changes)
        frames = {n: spark.createDataFrame([tuple(r.get(c) for c in S.SCHEMAS[n].names) for r in t[n]], S.SCHEMAS[n])
                  for n in (*TABLES, "admin_feed") if n in t}
        feed_rows = spark.createDataFrame([tuple(c.get(f) for f in S.SCHEMAS["admin_feed"].names) for c in changes], S.SCHEMAS["admin_feed"])
        check_investigators(maintain_investigators(frames, feed_rows), fold, outcomes)
