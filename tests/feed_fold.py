"""The change feed applied one change at a time, to find out what is refused and why."""

import re
import unicodedata

from admin_fold import Refused, need
from sequential import norm_text, parse_date, utf8_len

KEYS = {"cases": "case_id", "evidence": "evidence_id", "custody_log": "transfer_id", "lab_requests": "request_id",
        "suspects": "suspect_id", "persons": "person_id"}
STRUCTS = {"cases": "case_values", "evidence": "evidence_values", "custody_log": "custody_values", "suspects": "suspect_values",
           "lab_requests": "lab_values"}
FIELDS = {"cases": ["title", "description", "date_opened", "date_closed", "current_status"],
          "evidence": ["case_id", "type", "description", "collected_by", "collection_date", "status"],
          "custody_log": ["evidence_id", "transferred_from_id", "transferred_to_id", "transfer_timestamp", "access_type", "reason", "is_locked"],
          "suspects": ["full_name", "cnic", "contact_number", "address", "threat_level", "status"],
          "lab_requests": ["evidence_id", "analysis_type", "requested_by", "request_date", "status"]}
DATES = {"date_opened", "date_closed", "collection_date", "transfer_timestamp", "request_date"}
DEFAULTS = {"cases": {"current_status": "OPEN", "date_opened": None}, "evidence": {"status": "COLLECTED"},
            "custody_log": {"is_locked": "N", "transfer_timestamp": None}, "suspects": {"status": "ACTIVE"},
            "lab_requests": {"status": "PENDING", "request_date": None}}
CHOICES = {"cases": {"current_status": "OPEN CLOSED PENDING ARCHIVED"}, "evidence": {"status": "COLLECTED IN_LAB ANALYZED ARCHIVED DISPOSED"},
           "custody_log": {"access_type": "TRANSFER ANALYSIS RE-EXAMINATION RETURN DISPOSAL", "is_locked": "Y N"},
           "suspects": {"threat_level": "LOW MEDIUM HIGH CRITICAL", "status": "ACTIVE CLEARED ARRESTED RELEASED"},
           "lab_requests": {"status": "PENDING IN_PROGRESS COMPLETED REJECTED"}}
LIMITS = {"cases": {"title": 200}, "evidence": {"type": 50, "description": 500, "collected_by": 100}, "custody_log": {}, "lab_requests": {},
          "suspects": {"full_name": 100, "contact_number": 20, "address": 255}}
CHILDREN = {"cases": [(t, "case_id") for t in ("evidence", "clues", "assignments", "case_records", "nominations", "case_log")],
            "evidence": [(t, "evidence_id") for t in ("clues", "custody_log", "evidence_links", "lab_requests", "physical_states", "evidence_log")],
            "suspects": [("evidence_links", "suspect_id")],
            "persons": [("custody_log", "transferred_to_id"), ("custody_log", "transferred_from_id"), ("nominations", "person_id"),
                        ("investigators", "person_id"), ("suspects", "person_id")]}


class Tables:
    """Rows by key, named or not: those with an id given here have a key that no change can name."""

    def __init__(self, t):
        self.rows = {n: {(r[KEYS[n]] if n in KEYS else i): dict(r) for i, r in enumerate(rows)} for n, rows in t.items()}
        self.rows |= {"case_log": {}, "evidence_log": {}}
        self.unnamed = 0

    def put(self, table, row, key=None):
        self.unnamed += 1
        self.rows[table][("new", self.unnamed) if key is None else key] = row

    def referred(self, table, key, but=None):
        return any(r.get(c) == key for child, c in CHILDREN[table] for k, r in self.rows[child].items() if (child, k) != but)

    def refusal(self, c):
        target, key = c["target"], c["row_id"]
        rows = self.rows[target]
        if c["op"] != "add" and key not in rows:
            return "unknown_row"
        if c["op"] == "delete":
            person = rows[key].get("person_id") if target == "suspects" else None
            if self.referred(target, key) or person is not None and self.referred("persons", person, ("suspects", key)):
                return "blocked"
            del rows[key]
            self.rows["persons"].pop(person, None)
            return None
        try:
            self.change(c, target, key, rows)
        except Refused:
            return "invalid"
        return None

    def change(self, c, target, key, rows):
        add, values = c["op"] == "add", c[STRUCTS[target]] or {}
        old = {} if add else rows[key]
        if target == "suspects" and not add:
            need(old["person_id"] in self.rows["persons"])
            old = self.rows["persons"][old["person_id"]] | old
        new = {f: old.get(f) for f in FIELDS[target]}
        if add:
            new |= {f: c["changed_at"] if v is None else v for f, v in DEFAULTS[target].items()}
        for f in FIELDS[target]:
            raw = values.get(f)
            if raw is None or target == "evidence" and f == "case_id" and not add:
                continue
            if f in DATES:
                new[f], bad = parse_date(raw)
                need(not bad)
            else:
                new[f] = norm_text(raw, f in ("title", "description", "full_name", "cnic")) if isinstance(raw, str) else raw
        for f, limit in LIMITS[target].items():
            need(new[f] is None or utf8_len(new[f]) <= limit)
        for f, choices in CHOICES[target].items():
            need(new[f] is None or new[f] in choices.split())
        getattr(self, f"check_{target}")(new, old, add, values)
        if add:
            if target == "suspects":
                self.put("persons", {f: new[f] for f in ("full_name", "cnic", "contact_number", "address")})
                return
            need(key is None or key not in rows)
            self.put(target, new, key)
            return
        if target == "cases" and new["current_status"] != old["current_status"]:
            self.put("case_log", {"case_id": key})
        if target == "evidence" and any(new[f] != old[f] for f in ("status", "type", "collected_by")):
            self.put("evidence_log", {"evidence_id": key})
        rows[key] |= {f: v for f, v in new.items() if f in rows[key]}
        if target == "suspects":
            self.rows["persons"][old["person_id"]] |= {f: new[f] for f in ("full_name", "cnic", "contact_number", "address")}

    def check_cases(self, new, old, add, values):
        need(new["title"] and not all(unicodedata.category(x) == "Nd" for x in new["title"]) and new["date_opened"] is not None)
        need(add or new["current_status"] is not None or old["current_status"] is None)
        need(new["date_closed"] is None or new["date_closed"] >= new["date_opened"])

    def check_evidence(self, new, old, add, values):
        need(new["type"] and (not add or new["case_id"] in self.rows["cases"]))

    def check_custody_log(self, new, old, add, values):
        need(new["evidence_id"] in self.rows["evidence"] and new["transferred_to_id"] in self.rows["persons"] and new["transfer_timestamp"])
        need(new["transferred_from_id"] is None or new["transferred_from_id"] in self.rows["persons"])

    def check_lab_requests(self, new, old, add, values):
        need(new["requested_by"] and new["analysis_type"])
        need(add or utf8_len(new["requested_by"]) <= 100 and utf8_len(new["analysis_type"]) <= 100)
        need(not add and values.get("evidence_id") is None or new["evidence_id"] in self.rows["evidence"])

    def check_suspects(self, new, old, add, values):
        need(new["full_name"] and any(unicodedata.category(x)[0] == "L" for x in new["full_name"]))
        need(new["cnic"] and re.fullmatch("[0-9]{5}-[0-9]{7}-[0-9]", new["cnic"]))
        need(all(p["cnic"] != new["cnic"] for k, p in self.rows["persons"].items() if add or k != old["person_id"]))


def refusals(t, feed, allowed):
    """change_id and reason of each of the ``allowed`` changes that is refused."""
    tables, out = Tables(t), {}
    for c in sorted({c["change_id"]: c for c in feed}.values(), key=lambda c: c["change_id"]):
        if c["change_id"] in allowed and (why := tables.refusal(c)):
            out[c["change_id"]] = why
    return out
