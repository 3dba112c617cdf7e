"""Merging people registered twice, against a plain one-person-at-a-time version; all rows built here are made up."""

import collections

import pytest

from builders import T0, table
from casework.operators import duplicates, links
from casework.plans import queries as Q
from casework.sources import read_table


def merge_plainly(t):
    """Expected profile rows, and who was kept apart, from lists of Row by table name."""
    kept = {}
    for p in sorted(t["pairs"], key=lambda p: (p.person_a, p.person_b)):
        kept.setdefault(p.person_b, p.person_a)
    locked = {i for r in t["custody_log"] if r.is_locked == "Y" for i in (r.transferred_from_id, r.transferred_to_id)}
    apart = {a: b for a, b in kept.items() if a in locked}
    kept = {a: b for a, b in kept.items() if a not in locked}
    to = lambda i: kept.get(i, i)
    people = {p.person_id for p in t["persons"]} - set(kept)
    main = {}
    counts = {}
    for name, key, child, parent in (("investigators", "investigator_id", "assignments", "case_id"),
                                     ("suspects", "suspect_id", "evidence_links", "evidence_id")):
        person = {r[key]: to(r.person_id) for r in t[name]}
        main[key] = {}
        for k, p in sorted(person.items()):
            main[key].setdefault(p, k)
        pairs = {(r[parent], person[r[key]]) for r in t[child] if r[key] in person}
        counts[key] = collections.Counter(p for _, p in pairs)
    moved = collections.Counter(p for r in t["custody_log"] for p in {to(r.transferred_from_id), to(r.transferred_to_id)})
    named = collections.Counter(to(r.person_id) for r in t["nominations"])
    rows = {(p, tuple(sorted(a for a, b in kept.items() if b == p)), main["investigator_id"].get(p), main["suspect_id"].get(p),
             counts["investigator_id"][p], counts["suspect_id"][p], moved[p], named[p]) for p in people}
    return rows, apart


def profiles(df):
    return [(r.person_id, tuple(r.merged_ids), *r[2:]) for r in df.collect()]


def test_merged_profiles_equal_a_plain_merge(spark, sf001, tmp_path):
    t = {n: read_table(spark, sf001, n) for n in Q.PERSON_TABLES}
    want, apart = merge_plainly({n: df.collect() for n, df in t.items()}
                                | {"pairs": links.duplicate_person_candidates(t["persons"]).collect()})
    got = profiles(Q.merge_duplicate_persons(spark, sf001, str(tmp_path / "out")))
    assert len(got) == len(want) and set(got) == want
    assert any(r[1] for r in got)
    kept_apart = spark.read.parquet(str(tmp_path / "out" / "kept_apart")).collect()
    assert {r.person_id: r.kept_id for r in kept_apart} == apart


@pytest.fixture
def small(spark):
    person = lambda i, name, phone: {"person_id": i, "full_name": name, "cnic": str(i), "contact_number": phone}
    return {
        "persons": table(spark, "persons", [person(1, "Ann  Lee", "12-3"), person(2, "ann lee", "123"), person(3, "ANN LEE ", "1 2 3"),
                                            person(4, "Ann Lee", None), person(5, "Ann Lee", None)]),
        "investigators": table(spark, "investigators", [{"investigator_id": 7, "person_id": 2}, {"investigator_id": 8, "person_id": 1},
                                                        {"investigator_id": 9, "person_id": 99}, {"investigator_id": 10, "person_id": 99}]),
        "suspects": table(spark, "suspects", [{"suspect_id": 5, "person_id": 3}]),
        "assignments": table(spark, "assignments", [{"case_id": 1, "investigator_id": 7, "role": "LEAD"},
                                                    {"case_id": 1, "investigator_id": 8, "role": "SUPPORT"},
                                                    {"case_id": 2, "investigator_id": 8}, {"case_id": 2, "investigator_id": 77},
                                                    {"case_id": 3, "investigator_id": 10}]),
        "evidence_links": table(spark, "evidence_links", [{"evidence_id": 1, "suspect_id": 5}]),
        "custody_log": table(spark, "custody_log", [
            {"transfer_id": 1, "evidence_id": 1, "transferred_from_id": 1, "transferred_to_id": 2, "transfer_timestamp": T0, "is_locked": "N"},
            {"transfer_id": 2, "evidence_id": 1, "transferred_from_id": None, "transferred_to_id": 3, "transfer_timestamp": T0, "is_locked": "Y"}]),
        "nominations": table(spark, "nominations", [{"nomination_id": 1, "case_id": 1, "person_id": 2}]),
        "evidence": table(spark, "evidence", [{"evidence_id": 1, "case_id": 1}]),
    }


def test_references_follow_the_person_who_stays(small):
    done = duplicates.merge_duplicate_persons(small)
    assert [tuple(r) for r in done.merged.collect()] == [(2, 1)]
    assert [tuple(r) for r in done.kept_apart.collect()] == [(3, 1)]
    rows = lambda name, *columns: sorted(tuple(r) for r in done.tables[name].select(*columns).collect())
    assert rows("investigators", "investigator_id", "person_id") == [(7, 1), (9, 99), (10, 99)]
    assert [(r.case_id, r.investigator_id, r.role) for r in done.tables["assignments"].orderBy("case_id", "investigator_id").collect()] \
        == [(1, 7, "LEAD"), (2, 7, None), (2, 77, None), (3, 10, None)]
    assert [(r.transferred_from_id, r.transferred_to_id) for r in done.tables["custody_log"].orderBy("transfer_id").collect()] == [(1, 1), (None, 3)]
    assert sorted(profiles(duplicates.merged_profiles(done.tables, done.merged))) == [
        (1, (2,), 7, None, 2, 0, 1, 1), (3, (), None, 5, 0, 1, 1, 0), (4, (), None, None, 0, 0, 0, 0), (5, (), None, None, 0, 0, 0, 0)]


def test_roles_of_one_person_are_united(small):
    got = {(r.case_id, r.person_id): r.roles for r in duplicates.case_involvement(small).collect()}
    assert got == {(1, 1): ["handler", "investigator", "nominee", "suspect"], (2, 1): ["investigator"], (3, 99): ["investigator"]}
