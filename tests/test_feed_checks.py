"""Feed checks and approximate jobs against brute-force Python over the same rows."""

import re
import unicodedata

import pandas as pd
import pytest

from casework import schema as S
from casework.plans import queries as Q
from casework.sources import read_table
from sequential import norm_text, parse_date, strip, utf8_len

CASE_FIELDS = ["title", "description", "date_opened", "date_closed", "current_status"]


@pytest.fixture(scope="module")
def feed_rows(spark, sf001):
    rows = read_table(spark, sf001, "change_feed").collect()
    seen, out = set(), []
    for r in rows:
        if r.change_id not in seen:
            seen.add(r.change_id)
            out.append(r)
    return out


def _values(r, struct):
    v = r[struct]
    return v.asDict() if v is not None else None


def test_normalize_input(spark, sf001, feed_rows):
    want = set()
    for r in feed_rows:
        v = _values(r, "case_values")
        if v is None:
            continue
        out, blank, bad = {}, [], []
        for f in CASE_FIELDS:
            raw = v[f]
            if raw is not None and strip(raw) == "":
                blank.append(f)
            if f.startswith("date"):
                val, b = parse_date(raw)
                if b:
                    bad.append(f)
                out[f] = val
            else:
                out[f] = norm_text(raw, f in ("title", "description"))
        want.add((r.change_id, *[out[f] for f in CASE_FIELDS], tuple(sorted(blank)),
                  tuple(sorted(bad))))
    got = {(g.change_id, g.title, g.description, g.date_opened, g.date_closed, g.current_status,
            tuple(g.blank_fields), tuple(g.bad_fields))
           for g in Q.normalize_input(spark, sf001).collect()}
    assert got == want


def test_validate_intake(spark, sf001, feed_rows):
    want = set()
    cnic_re = re.compile(r"[0-9]{5}-[0-9]{7}-[0-9]")
    for r in feed_rows:
        if r.op not in ("add", "edit") or r.target not in ("cases", "suspects"):
            continue
        struct = "case_values" if r.target == "cases" else "suspect_values"
        v = _values(r, struct) or {}
        add = r.op == "add"

        def applies(f):
            return add or v.get(f) is not None

        if r.target == "cases":
            t = norm_text(v.get("title"), True)
            if applies("title") and t is None:
                want.add((r.change_id, "title_missing"))
            if applies("title") and t is not None and all(
                    unicodedata.category(ch) == "Nd" for ch in t):
                want.add((r.change_id, "title_digits"))
            if applies("date_opened") and parse_date(v.get("date_opened"))[0] is None:
                want.add((r.change_id, "date_opened_missing"))
        else:
            n = norm_text(v.get("full_name"), True)
            c = norm_text(v.get("cnic"), True)
            if applies("full_name") and n is None:
                want.add((r.change_id, "name_missing"))
            if applies("full_name") and n is not None and not any(
                    unicodedata.category(ch).startswith("L") for ch in n):
                want.add((r.change_id, "name_no_letter"))
            if applies("cnic") and c is None:
                want.add((r.change_id, "cnic_missing"))
            if applies("cnic") and c is not None and not cnic_re.fullmatch(c):
                want.add((r.change_id, "cnic_pattern"))
    got = {(g.change_id, g.rule) for g in Q.validate_intake(spark, sf001).collect()}
    assert got == want


ENUMS = {"cases": {"current_status": {"OPEN", "CLOSED", "PENDING", "ARCHIVED"}},
         "evidence": {"status": {"COLLECTED", "IN_LAB", "ANALYZED", "ARCHIVED", "DISPOSED"}},
         "custody_log": {"access_type": {"TRANSFER", "ANALYSIS", "RE-EXAMINATION", "RETURN",
                                         "DISPOSAL"}, "is_locked": {"Y", "N"}},
         "suspects": {"threat_level": {"LOW", "MEDIUM", "HIGH", "CRITICAL"},
                      "status": {"ACTIVE", "CLEARED", "ARRESTED", "RELEASED"}},
         "lab_requests": {"status": {"PENDING", "IN_PROGRESS", "COMPLETED", "REJECTED"}}}
STRUCTS = {"cases": "case_values", "evidence": "evidence_values", "custody_log": "custody_values",
           "suspects": "suspect_values", "lab_requests": "lab_values"}


def test_check_domains(spark, sf001, feed_rows):
    want = set()
    for r in feed_rows:
        if r.op not in ("add", "edit") or r.target not in STRUCTS:
            continue
        v = _values(r, STRUCTS[r.target]) or {}
        for f, allowed in ENUMS[r.target].items():
            x = norm_text(v.get(f), False)
            if x is not None and x not in allowed:
                want.add((r.target, str(r.change_id), "enum", f))
        if r.target == "suspects":
            c = norm_text(v.get("cnic"), True)
            if c is not None and not re.fullmatch(r"[0-9]{5}-[0-9]{7}-[0-9]", c):
                want.add((r.target, str(r.change_id), "pattern", "cnic"))
    got = {tuple(g) for g in Q.check_domains(spark, sf001).collect()}
    assert got == want


def test_evidence_type_variants(spark, sf001):
    ev = read_table(spark, sf001, "evidence").select("type").toPandas()
    groups = {}
    for t in ev["type"]:
        canon = re.sub(r"\s+", "_", strip(t)).upper() if t is not None else None
        groups.setdefault(canon, []).append(t)
    want = {(k, len(v), len(set(v)), tuple(sorted(set(v)))) for k, v in groups.items()}
    got = {(g.canonical, g.n_items, g.n_spellings, tuple(g.spellings))
           for g in Q.evidence_type_variants(spark, sf001).collect()}
    assert got == want


def test_duplicate_person_candidates(spark, sf001):
    p = read_table(spark, sf001, "persons").toPandas()
    keyed = {}
    for r in p.itertuples(index=False):
        if r.full_name is None or r.contact_number is None:
            continue
        digits = "".join(ch for ch in r.contact_number if unicodedata.category(ch) == "Nd")
        if not digits:
            continue
        name = re.sub(r"\s+", " ", strip(r.full_name)).lower()
        keyed.setdefault((name, digits), []).append(int(r.person_id))
    want = {(a, b, k[0], k[1]) for k, ids in keyed.items() for a in ids for b in ids if a < b}
    got = {tuple(g) for g in Q.duplicate_person_candidates(spark, sf001).collect()}
    assert got == want and len(want) > 0


def _dwells(custody: pd.DataFrame):
    out = {}
    for _, g in custody.sort_values(["evidence_id", "transfer_timestamp", "transfer_id"]).groupby(
            "evidence_id"):
        rows = list(g.itertuples(index=False))
        for a, b in zip(rows, rows[1:]):
            hours = (b.transfer_timestamp - a.transfer_timestamp).total_seconds() / 3600
            key = a.access_type if isinstance(a.access_type, str) else None
            out.setdefault(key, []).append(hours)
    return out


def test_check_columns_lengths_and_required(spark, sf001, feed_rows):
    limits = {"cases": {"title": 200, "current_status": 30},
              "evidence": {"type": 50, "description": 500, "collected_by": 100, "status": 30},
              "custody_log": {"access_type": 30, "reason": 500, "is_locked": 1},
              "lab_requests": {"requested_by": 100, "analysis_type": 100, "status": 30},
              "suspects": {"full_name": 100, "cnic": 15, "contact_number": 20, "address": 255,
                           "status": 30}}
    required = {"cases": ["title", "date_opened"], "evidence": ["case_id", "type"],
                "custody_log": ["evidence_id", "transferred_to_id", "transfer_timestamp"],
                "lab_requests": ["evidence_id", "requested_by", "analysis_type"],
                "suspects": ["full_name", "cnic"]}
    dates = {"date_opened", "date_closed", "collection_date", "transfer_timestamp", "request_date"}
    defaults = {"current_status", "status", "is_locked", "date_opened", "transfer_timestamp",
                "request_date"}
    want = set()
    for r in feed_rows:
        if r.op != "add" or r.target not in STRUCTS:
            continue
        v = _values(r, STRUCTS[r.target]) or {}
        fields = S.SCHEMAS["change_feed"][STRUCTS[r.target]].dataType.fieldNames()
        vals = {}
        for f in fields:
            raw = v.get(f)
            if raw is None and f in defaults:
                vals[f] = "default"
            elif f in dates:
                vals[f] = parse_date(raw)[0]
            elif isinstance(raw, str):
                vals[f] = norm_text(raw, f in ("title", "description", "full_name", "cnic"))
            else:
                vals[f] = raw
        for f in required[r.target]:
            if vals.get(f) is None:
                want.add((r.target, str(r.change_id), "required", f))
        for f, n in limits[r.target].items():
            x = vals.get(f)
            if isinstance(x, str) and x != "default" and utf8_len(x) > n:
                want.add((r.target, str(r.change_id), "length", f))
    got = {tuple(g) for g in Q.check_columns(spark, sf001).collect()}
    assert got == want


def test_feed_side_of_unique_foreign_key_and_row_checks(spark, sf001, feed_rows):
    t = {n: read_table(spark, sf001, n).toPandas() for n in
         ("persons", "cases", "evidence", "custody_log", "lab_requests", "suspects")}
    keys = {"cases": set(t["cases"].case_id), "evidence": set(t["evidence"].evidence_id),
            "custody_log": set(t["custody_log"].transfer_id),
            "lab_requests": set(t["lab_requests"].request_id),
            "suspects": set(t["suspects"].suspect_id)}
    persons = set(t["persons"].person_id)
    cnics = set(t["persons"].cnic)
    uq, fk, rr = set(), set(), set()
    claimed, seen_cnic = {}, set()
    for r in sorted(feed_rows, key=lambda r: r.change_id):
        ref = str(r.change_id)
        if r.op == "add":
            if r.row_id is not None:
                if r.row_id in keys.get(r.target, set()) or r.row_id in claimed.get(r.target, set()):
                    uq.add(("feed", r.target, ref, "row_id"))
                claimed.setdefault(r.target, set()).add(r.row_id)
            if r.target == "suspects":
                c = norm_text((_values(r, "suspect_values") or {}).get("cnic"), True)
                if c is not None:
                    if c in cnics or c in seen_cnic:
                        uq.add(("feed", "suspects", ref, "cnic"))
                    seen_cnic.add(c)
            v = _values(r, STRUCTS[r.target]) if r.target in STRUCTS else None
            v = v or {}
            checks = {"evidence": [("case_id", keys["cases"])],
                      "custody_log": [("evidence_id", keys["evidence"]),
                                      ("transferred_from_id", persons),
                                      ("transferred_to_id", persons)],
                      "lab_requests": [("evidence_id", keys["evidence"])]}.get(r.target, [])
            for col, parent in checks:
                if v.get(col) is not None and v[col] not in parent:
                    fk.add(("feed", r.target, ref, col))
        if r.op in ("add", "edit") and r.target == "cases":
            v = _values(r, "case_values") or {}
            o, _ = parse_date(v.get("date_opened"))
            c, _ = parse_date(v.get("date_closed"))
            if o is not None and c is not None and c < o:
                rr.add(("feed", "cases", ref, "closed_before_opened"))
    got_uq = {tuple(g) for g in Q.check_unique(spark, sf001).collect() if g.source == "feed"}
    got_fk = {tuple(g) for g in Q.check_foreign_keys(spark, sf001).collect() if g.source == "feed"}
    got_rr = {tuple(g) for g in Q.check_row_rules(spark, sf001).collect() if g.source == "feed"}
    assert got_uq == uq and uq
    assert got_fk == fk and fk
    assert got_rr == rr and rr
