"""Archiving against a search that drops one case at a time."""

import random

from builders import table
from casework import schema as S
from casework.operators import archive
from casework.plans import queries as Q
from casework.sources import read_table


def movable(t):
    """Cases that can move, by dropping any that a row outside refers to until none is left."""
    owner = {e["evidence_id"]: e["case_id"] for e in t["evidence"]}
    state = {s["state_id"]: owner.get(s["evidence_id"]) for s in t["physical_states"]}
    refers = [(c["case_id"], owner.get(c["evidence_id"])) for c in t["clues"]]
    refers += [(owner.get(r["evidence_id"]), state.get(r["state_id"])) for r in t["lab_requests"]]
    moving = {c["case_id"] for c in t["cases"] if c["current_status"] == "ARCHIVED"}
    while True:
        held = {b for a, b in refers if b in moving and a not in moving}
        if not held:
            return moving, owner
        moving -= held


def check(t, rows):
    moving, owner = movable(rows)
    done = archive.archive_cases(t)
    for name in [*archive.BY_CASE, *archive.BY_EVIDENCE]:
        case = (lambda r: r["case_id"]) if name in archive.BY_CASE else (lambda r: owner.get(r["evidence_id"]))
        want = [r for r in rows[name] if case(r) in moving]
        got = [r.asDict() for r in done.moved[name].collect()]
        assert sorted(got, key=str) == sorted(want, key=str), name
        assert done.kept[name].count() == len(rows[name]) - len(want)
    archived = {c["case_id"] for c in rows["cases"] if c["current_status"] == "ARCHIVED"}
    assert sorted(r.case_id for r in done.held_back.collect()) == sorted(archived - moving)
    return moving, archived


def test_chains_of_references_hold_cases_back(spark):
    pick = random.Random(4)
    rows = {n: [] for n in [*archive.BY_CASE, *archive.BY_EVIDENCE]}
    rows["cases"] = [{"case_id": c, "current_status": "OPEN" if c in (0, 50) else "ARCHIVED"} for c in range(60)]
    rows["evidence"] = [{"evidence_id": 100 + c, "case_id": c} for c in range(62)]
    cites = [(c, 101 + c) for c in range(6)] + [(20, 121), (21, 120), (70, 130), (31, 999), (40, None)]  # a chain, a pair, strays
    rows["clues"] = [{"clue_id": i, "case_id": a, "evidence_id": b} for i, (a, b) in enumerate(cites)]
    rows["physical_states"] = [{"state_id": 200 + c, "evidence_id": 100 + c} for c in range(60)]
    rows["lab_requests"] = [{"request_id": i, "evidence_id": a, "state_id": b} for i, (a, b) in enumerate(
        [(150, 251), (151, 252), (888, 253), (154, 254), (155, 777), (157, None)] + [(pick.randint(132, 140), pick.randint(232, 240)) for _ in range(5)])]
    rows["custody_log"] = [{"transfer_id": i, "evidence_id": pick.randint(90, 170)} for i in range(80)]
    rows = {n: [{c: r.get(c) for c in S.SCHEMAS[n].names} for r in own] for n, own in rows.items()}
    t = {n: spark.createDataFrame([tuple(r.values()) for r in own], S.SCHEMAS[n]) for n, own in rows.items()}
    moving, archived = check(t, rows)
    assert {20, 21, 7, 54} <= moving and not moving & {1, 2, 3, 4, 5, 6, 30, 51, 52, 53} and moving < archived


def test_stored_tables_split_without_dangling_references(spark, sf001, tmp_path):
    names = [*archive.BY_CASE, *archive.BY_EVIDENCE]
    t = {n: read_table(spark, sf001, n) for n in names}
    check(t, {n: [r.asDict() for r in df.collect()] for n, df in t.items()})
    counts = {r.table_name: (r.n_moved, r.n_kept) for r in Q.archive_cases(spark, sf001, str(tmp_path / "out")).collect()}
    assert set(counts) == set(names) and all(sum(counts[n]) == t[n].count() for n in names)


def test_rows_stay_where_they_are_when_few_cases_move(spark):
    def of_range(name, **values):
        ids = spark.range(1, 30_001)
        return ids.selectExpr(*[f"CAST({values.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}" for f in S.SCHEMAS[name].fields])

    t = {name: table(spark, name, []) for name in [*archive.BY_CASE, *archive.BY_EVIDENCE]}
    t |= {"cases": of_range("cases", case_id="id", current_status="IF(id = 5, 'ARCHIVED', 'OPEN')"),
          "evidence": of_range("evidence", evidence_id="id", case_id="id"),
          "custody_log": of_range("custody_log", transfer_id="id", evidence_id="id")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        done = archive.archive_cases(t)
        for name in ("cases", "evidence", "custody_log"):
            for part in (done.moved[name], done.kept[name]):
                assert "SortMergeJoin" not in part._jdf.queryExecution().executedPlan().toString()
            assert (done.moved[name].count(), done.kept[name].count()) == (1, 29_999)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
