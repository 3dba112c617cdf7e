"""Plain sequential re-implementations that the tests compare the Spark jobs with.

They apply the same rules one change at a time, in change order, over
pandas frames collected from small test tables; the Spark operators must
agree with them exactly.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

CASE_STATUSES = {"OPEN", "CLOSED", "PENDING", "ARCHIVED"}
EVIDENCE_STATUSES = {"COLLECTED", "IN_LAB", "ANALYZED", "ARCHIVED", "DISPOSED"}
_DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$")
_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace() and c not in range(0x1c, 0x20))


def strip(s):
    return s.strip(_WS)


def norm_text(raw, stripped):
    if raw is None:
        return None
    t = strip(raw)
    if t == "":
        return None
    return t if stripped else raw


def parse_date(raw):
    """Returns (value, bad)."""
    if raw is None:
        return None, False
    t = strip(raw)
    if t == "":
        return None, False
    m = _DATE.match(t)
    if not m:
        return None, True
    try:
        d = dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        if m.group(4):
            h, mi, s = int(m.group(5)), int(m.group(6)), int(m.group(7))
            if h > 23 or mi > 59 or s > 59:
                return None, True
            d = d.replace(hour=h, minute=mi, second=s)
        return d, False
    except ValueError:
        return None, True


def utf8_len(s):
    return len(s.encode("utf-8"))


def _ts(x):
    if x is None or (not isinstance(x, str) and pd.isna(x)):
        return None
    return pd.Timestamp(x).to_pydatetime()


def fold_case_edits(cases: pd.DataFrame, feed: pd.DataFrame):
    """Returns (final rows by case_id, accepted change ids, history rows, log rows)."""
    state = {}
    for r in cases.itertuples(index=False):
        state[r.case_id] = dict(title=r.title, description=r.description,
                                date_opened=_ts(r.date_opened), date_closed=_ts(r.date_closed),
                                current_status=r.current_status)
    edits = feed[(feed.target == "cases") & (feed.op == "edit")].drop_duplicates("change_id")
    edits = edits.sort_values("change_id")
    accepted, history, log = [], [], []
    RESULTS.clear()
    for r in edits.itertuples(index=False):
        if r.row_id is None or pd.isna(r.row_id) or int(r.row_id) not in state:
            continue
        key = int(r.row_id)
        cur = state[key]
        v = r.case_values.asDict() if hasattr(r.case_values, "asDict") else (r.case_values or {})
        new = dict(cur)
        bad = False
        for f in ("title", "description"):
            if v.get(f) is not None:
                new[f] = norm_text(v[f], True)
        if v.get("current_status") is not None:
            new["current_status"] = norm_text(v["current_status"], False)
        for f in ("date_opened", "date_closed"):
            if v.get(f) is not None:
                val, b = parse_date(v[f])
                bad = bad or b
                new[f] = val
        if bad:
            continue
        t = new["title"]
        if t is None or re.fullmatch(r"\d+", t) or utf8_len(t) > 200:
            continue
        if new["date_opened"] is None:
            continue
        st = new["current_status"]
        if st is None and cur["current_status"] is not None:
            continue
        if st is not None and st not in CASE_STATUSES:
            continue
        if new["date_closed"] is not None and new["date_closed"] < new["date_opened"]:
            continue
        accepted.append(r.change_id)
        history.append((r.change_id, key, cur["title"], cur["current_status"]))
        if st != cur["current_status"]:
            log.append((r.change_id, key, st))
        state[key] = new
        RESULTS[r.change_id] = (key, r.changed_at, dict(new))
    return state, accepted, history, log


# Resulting row after each accepted case edit of the last fold: change_id -> (case, time, row).
RESULTS: dict = {}


THREATS = {"LOW", "MEDIUM", "HIGH", "CRITICAL"}
SUSPECT_STATUSES = {"ACTIVE", "CLEARED", "ARRESTED", "RELEASED"}
_CNIC = re.compile(r"[0-9]{5}-[0-9]{7}-[0-9]")


def _letter(s):
    return any(c.isalpha() for c in s)


def fold_suspect_edits(suspects: pd.DataFrame, persons: pd.DataFrame, feed: pd.DataFrame):
    """Suspect edits one at a time; returns (final rows by suspect_id, accepted change ids)."""
    people = {int(r.person_id): r for r in persons.itertuples(index=False)}
    holders = {}
    for r in persons.itertuples(index=False):
        holders.setdefault(r.cnic, set()).add(int(r.person_id))
    state = {}
    for r in suspects.itertuples(index=False):
        p = people.get(int(r.person_id))
        if p is None:
            continue
        state[int(r.suspect_id)] = dict(person_id=int(r.person_id), full_name=p.full_name,
                                        cnic=p.cnic, contact_number=p.contact_number,
                                        address=p.address, threat_level=r.threat_level,
                                        status=r.status)
    claims = {}
    edits = feed[(feed.target == "suspects") & (feed.op == "edit")].drop_duplicates("change_id")
    accepted = []
    for r in edits.sort_values("change_id").itertuples(index=False):
        if r.row_id is None or pd.isna(r.row_id) or int(r.row_id) not in state:
            continue
        key = int(r.row_id)
        cur = state[key]
        v = r.suspect_values.asDict() if hasattr(r.suspect_values, "asDict") else (r.suspect_values or {})
        new = dict(cur)
        for f in ("full_name", "cnic"):
            if v.get(f) is not None:
                new[f] = norm_text(v[f], True)
        for f in ("contact_number", "address", "threat_level", "status"):
            if v.get(f) is not None:
                new[f] = norm_text(v[f], False)
        n, c = new["full_name"], new["cnic"]
        if n is None or utf8_len(n) > 100 or not _letter(n):
            continue
        if c is None or not _CNIC.fullmatch(c):
            continue
        if new["contact_number"] is not None and utf8_len(new["contact_number"]) > 20:
            continue
        if new["address"] is not None and utf8_len(new["address"]) > 255:
            continue
        if new["threat_level"] is not None and new["threat_level"] not in THREATS:
            continue
        if new["status"] is not None and new["status"] not in SUSPECT_STATUSES:
            continue
        me = cur["person_id"]
        changed = v.get("cnic") is not None and c != cur["cnic"]
        if changed and ((holders.get(c, set()) - {me}) or (claims.get(c, set()) - {me})):
            continue
        if changed:
            claims.setdefault(c, set()).add(me)
        accepted.append(r.change_id)
        state[key] = new
    return state, accepted


ACCESS = {"TRANSFER", "ANALYSIS", "RE-EXAMINATION", "RETURN", "DISPOSAL"}
LAB = {"PENDING", "IN_PROGRESS", "COMPLETED", "REJECTED"}
STRUCT_OF = {"cases": "case_values", "evidence": "evidence_values",
             "custody_log": "custody_values", "lab_requests": "lab_values",
             "suspects": "suspect_values"}
KEY_OF = {"cases": "case_id", "evidence": "evidence_id", "custody_log": "transfer_id",
          "lab_requests": "request_id", "suspects": "suspect_id"}
DATES = {"date_opened", "date_closed", "collection_date", "transfer_timestamp", "request_date"}
STRIPPED = {"title", "description", "full_name", "cnic"}


def _normalized(r, target):
    v = getattr(r, STRUCT_OF[target])
    v = v.asDict() if v is not None else {}
    out, bad = {}, False
    for f, raw in v.items():
        if f in DATES:
            val, b = parse_date(raw)
            bad = bad or b
            out[f] = val
        elif isinstance(raw, str):
            out[f] = norm_text(raw, f in STRIPPED)
        else:
            out[f] = raw
    return v, out, bad


def sequential_inserts(tables: dict, feed: pd.DataFrame):
    """Accepted adds (change_id, target, new_id) computed one change at a time."""
    adds = feed[feed.op == "add"].drop_duplicates("change_id").sort_values("change_id")
    stored = {t: set(int(x) for x in tables[t][KEY_OF[t]].dropna()) for t in KEY_OF}
    high = {t: max(stored[t] | {0}) for t in KEY_OF}
    for r in adds.itertuples(index=False):
        if r.target in high and r.row_id is not None and not pd.isna(r.row_id):
            high[r.target] = max(high[r.target], int(r.row_id))
    next_id = {t: high[t] + 1 for t in KEY_OF}
    assigned = {}
    for r in adds.itertuples(index=False):
        if r.target in KEY_OF and (r.row_id is None or pd.isna(r.row_id)):
            assigned[r.change_id] = next_id[r.target]
            next_id[r.target] += 1
    persons = set(int(x) for x in tables["persons"].person_id)
    claimed = {t: set() for t in KEY_OF}
    out = []
    for r in adds.itertuples(index=False):
        t = r.target
        if t not in ("cases", "evidence", "custody_log", "lab_requests"):
            continue
        raw, v, bad = _normalized(r, t)
        if bad:
            continue
        ok = True
        if t == "cases":
            title = v.get("title")
            opened = v.get("date_opened") if raw.get("date_opened") is not None else r.changed_at
            status = v.get("current_status") if raw.get("current_status") is not None else "OPEN"
            closed = v.get("date_closed")
            ok = (title is not None and not re.fullmatch(r"\d+", title) and utf8_len(title) <= 200
                  and opened is not None and (status is None or status in CASE_STATUSES)
                  and not (closed is not None and closed < opened))
        elif t == "evidence":
            status = v.get("status") if raw.get("status") is not None else "COLLECTED"
            ok = (v.get("case_id") is not None and v.get("type") is not None
                  and v["case_id"] in stored["cases"] and utf8_len(v["type"]) <= 50
                  and utf8_len(v.get("description") or "") <= 500
                  and utf8_len(v.get("collected_by") or "") <= 100
                  and (status is None or status in EVIDENCE_STATUSES))
        elif t == "custody_log":
            lock = v.get("is_locked") if raw.get("is_locked") is not None else "N"
            when = v.get("transfer_timestamp") if raw.get("transfer_timestamp") is not None \
                else r.changed_at
            ok = (v.get("evidence_id") in stored["evidence"]
                  and v.get("transferred_to_id") in persons and when is not None
                  and (v.get("transferred_from_id") is None or v["transferred_from_id"] in persons)
                  and (v.get("access_type") is None or v["access_type"] in ACCESS)
                  and (lock is None or lock in {"Y", "N"}))
        else:
            status = v.get("status") if raw.get("status") is not None else "PENDING"
            ok = (v.get("evidence_id") in stored["evidence"] and v.get("requested_by") is not None
                  and v.get("analysis_type") is not None and (status is None or status in LAB))
        if not ok:
            continue
        if r.row_id is not None and not pd.isna(r.row_id):
            rid = int(r.row_id)
            if rid in stored[t] or rid in claimed[t]:
                continue
            claimed[t].add(rid)
            out.append((r.change_id, t, rid))
        else:
            out.append((r.change_id, t, assigned[r.change_id]))
    return out


EVIDENCE_FIELDS = ["type", "description", "collected_by", "collection_date", "status"]


def fold_evidence_edits(evidence: pd.DataFrame, feed: pd.DataFrame):
    """Evidence edits one at a time.

    Returns (final rows by id, number of accepted edits, field log rows,
    change_id -> (evidence_id, changed_at, resulting row)).
    """
    state = {}
    for r in evidence.itertuples(index=False):
        row = {f: (None if pd.isna(getattr(r, f)) else getattr(r, f)) for f in EVIDENCE_FIELDS}
        if row["collection_date"] is not None:
            row["collection_date"] = pd.Timestamp(row["collection_date"]).to_pydatetime()
        state[int(r.evidence_id)] = row
    edits = feed[(feed.target == "evidence") & (feed.op == "edit")].drop_duplicates("change_id")
    log, results, n_history = [], {}, 0
    for r in edits.sort_values("change_id").itertuples(index=False):
        if r.row_id is None or pd.isna(r.row_id) or int(r.row_id) not in state:
            continue
        key = int(r.row_id)
        cur = state[key]
        v = r.evidence_values.asDict() if r.evidence_values is not None else {}
        new = dict(cur)
        bad = False
        if v.get("collection_date") is not None:
            new["collection_date"], bad = parse_date(v["collection_date"])
        for fld in ("type", "collected_by", "status"):
            if v.get(fld) is not None:
                new[fld] = norm_text(v[fld], False)
        if v.get("description") is not None:
            new["description"] = norm_text(v["description"], True)
        t = new["type"]
        if (bad or t is None or utf8_len(t) > 50 or utf8_len(new["description"] or "") > 500
                or utf8_len(new["collected_by"] or "") > 100
                or (new["status"] is not None and new["status"] not in EVIDENCE_STATUSES)):
            continue
        n_history += 1
        for name, fld in (("STATUS", "status"), ("TYPE", "type"), ("COLLECTED_BY", "collected_by")):
            if new[fld] != cur[fld]:
                log.append((key, name, cur[fld], new[fld]))
        state[key] = new
        results[r.change_id] = (key, r.changed_at, dict(new))
    return state, n_history, log, results
