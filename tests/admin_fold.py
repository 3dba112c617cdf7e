"""The administrative feed applied one change at a time, to compare the Spark jobs with."""

import re
import unicodedata

from sequential import norm_text, parse_date, utf8_len

LIMITS = {"record_type": 50, "prepared_by": 100, "nominated_by": 100, "role_in_case": 100, "recorded_by": 100,
          "contact_number": 20, "address": 255, "rank": 50, "department": 100, "batch_no": 20}
CHOICES = {"status": (None, "DRAFT", "FINAL", "ARCHIVED"), "dissemination_status": (None, "PENDING", "APPROVED", "REJECTED", "DISSEMINATED")}
PERSON = ["full_name", "cnic", "contact_number", "address"]
INVESTIGATOR = ["rank", "department", "batch_no"]


class Refused(Exception):
    pass


def need(condition):
    if not condition:
        raise Refused


class Fold:
    """Tables as dictionaries by key; ``t`` maps table names to lists of rows (dicts)."""

    def __init__(self, t):
        keys = {"case_records": "record_id", "nominations": "nomination_id", "users": "user_id", "clues": "clue_id",
                "investigators": "investigator_id", "persons": "person_id"}
        self.keys = keys
        self.rows = {n: {r[k]: dict(r) for r in t.get(n, [])} for n, k in keys.items()}
        self.next = {n: max([0, *self.rows[n]]) + 1 for n in keys}
        self.cases = {r["case_id"] for r in t.get("cases", [])}
        self.items = {r["evidence_id"] for r in t.get("evidence", [])}
        self.assigned = {r["investigator_id"] for r in t.get("assignments", [])}
        self.held = {r[c] for r in t.get("custody_log", []) for c in ("transferred_from_id", "transferred_to_id")}
        self.held |= {r["person_id"] for r in t.get("suspects", [])}

    def add(self, table, row):
        key = self.next[table]
        self.next[table] += 1
        self.rows[table][key] = {self.keys[table]: key, **row}
        return key

    def apply(self, c):
        """The key of the row changed, or None if the change is refused."""
        try:
            return getattr(self, c["target"])(c)
        except Refused:
            return None

    def given(self, values, dates=(), stripped=()):
        out = {}
        for f, raw in (values or {}).items():
            if raw is None or not isinstance(raw, str):
                if raw is not None:
                    out[f] = raw
                continue
            if f in dates:
                out[f], bad = parse_date(raw)
                need(not bad)
            else:
                out[f] = norm_text(raw, f in stripped)
        return out

    def valid(self, row, fields):
        for f in fields:
            need(f not in LIMITS or row.get(f) is None or utf8_len(row[f]) <= LIMITS[f])
            need(f not in CHOICES or row.get(f) in CHOICES[f])

    def case_records(self, c):
        rows = self.rows["case_records"]
        if c["op"] == "delete":
            need(c["row_id"] in rows)
            del rows[c["row_id"]]
            return c["row_id"]
        need(c["op"] in ("add", "edit"))
        new = self.given(c["record_values"], ["record_date"], ["description"])
        fields = ["record_type", "prepared_by", "record_date", "description", "status"]
        if c["op"] == "edit":
            need(c["row_id"] in rows)
            new.pop("case_id", None)
            row = rows[c["row_id"]] | new
        else:
            need(new.get("case_id") in self.cases)
            row = {f: None for f in fields} | {"record_date": c["changed_at"], "status": "DRAFT"} | new
        self.valid(row, ["record_type", "prepared_by", "status"])
        need(row["record_type"] is not None)
        if c["op"] == "add":
            return self.add("case_records", row)
        rows[c["row_id"]] = row
        return c["row_id"]

    def nominations(self, c):
        rows = self.rows["nominations"]
        if c["op"] == "edit":
            need(c["row_id"] in rows and (c["nomination_values"] or {}).get("dissemination_status") is not None)
            new = self.given({"dissemination_status": c["nomination_values"]["dissemination_status"]})
            self.valid(new, new)
            rows[c["row_id"]] |= new
            return c["row_id"]
        need(c["op"] == "add")
        new = self.given(c["nomination_values"], ["nomination_date"])
        need(new.get("case_id") in self.cases and new.get("person_id") in self.rows["persons"])
        row = {"nominated_by": None, "role_in_case": None, "nomination_date": c["changed_at"], "dissemination_status": "PENDING"} | new
        self.valid(row, row)
        return self.add("nominations", row)

    def users(self, c):
        rows = self.rows["users"]
        need(c["op"] in ("add", "edit"))
        new = self.given(c["user_values"], stripped=["username"])
        if c["op"] == "add":
            need(new.get("username") and utf8_len(new["username"]) <= 50 and new["username"] not in {r["username"] for r in rows.values()})
            row = {"full_name": None, "role": None} | new | {"is_active": 1}
        else:
            need(c["row_id"] in rows)
            new.pop("username", None)
            if "is_active" in new:
                need(new["is_active"] in (0, 1) and rows[c["row_id"]]["username"] != c["actor"])
            row = rows[c["row_id"]] | new
        need(row["full_name"] is None or utf8_len(row["full_name"]) <= 100)
        need(row["role"] in ("dba", "supervisor", "investigator", "lab_tech", "legal"))
        if c["op"] == "add":
            return self.add("users", row)
        rows[c["row_id"]] = row
        return c["row_id"]

    def clues(self, c):
        rows = self.rows["clues"]
        if c["op"] == "delete":
            need(c["row_id"] in rows)
            del rows[c["row_id"]]
            return c["row_id"]
        need(c["op"] == "add")
        row = {"evidence_id": None, "description": None, "discovery_date": None, "recorded_by": None} | self.given(
            c["clue_values"], ["discovery_date"], ["description"])
        need(row.get("case_id") in self.cases and (row["evidence_id"] is None or row["evidence_id"] in self.items))
        need(row["description"] and utf8_len(row["description"]) <= 1000)
        self.valid(row, ["recorded_by"])
        return self.add("clues", row)

    def investigators(self, c):
        rows, persons = self.rows["investigators"], self.rows["persons"]
        need(c["op"] in ("add", "edit", "delete"))
        if c["op"] != "add":
            need(c["row_id"] in rows and rows[c["row_id"]]["person_id"] in persons)
            own = rows[c["row_id"]]["person_id"]
        if c["op"] == "delete":
            need(c["row_id"] not in self.assigned and own not in self.held)
            need(own not in {n["person_id"] for n in self.rows["nominations"].values()})
            del rows[c["row_id"]], persons[own]
            return c["row_id"]
        new = self.given(c["investigator_values"], stripped=["full_name", "cnic"])
        row = {f: None for f in PERSON + INVESTIGATOR} | (persons[own] | rows[c["row_id"]] if c["op"] == "edit" else {}) | new
        need(row["full_name"] and utf8_len(row["full_name"]) <= 100 and row["cnic"] and re.fullmatch("[0-9]{5}-[0-9]{7}-[0-9]", row["cnic"]))
        need(c["op"] == "edit" or any(unicodedata.category(x)[0] == "L" for x in row["full_name"]))
        self.valid(row, PERSON + INVESTIGATOR)
        need(all(p["cnic"] != row["cnic"] for k, p in persons.items() if c["op"] == "add" or k != own))
        if c["op"] == "add":
            person = self.add("persons", {f: row[f] for f in PERSON})
            return self.add("investigators", {"person_id": person} | {f: row[f] for f in INVESTIGATOR})
        persons[own] |= {f: row[f] for f in PERSON}
        rows[c["row_id"]] |= {f: row[f] for f in INVESTIGATOR}
        return c["row_id"]


def run(t, feed, allowed=None):
    """Apply all changes once, in order; the fold and the row changed per change_id (None if refused)."""
    fold, done = Fold(t), {}
    for c in sorted({c["change_id"]: c for c in feed}.values(), key=lambda c: c["change_id"]):
        done[c["change_id"]] = fold.apply(c) if allowed is None or c["change_id"] in allowed else None
    return fold, done
