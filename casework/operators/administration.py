"""Case records, nominations and user accounts kept up to date from the administrative feed.

Changes apply in change order, and later ones may name rows added earlier in the
feed.  No table needs to be replayed for that: whether an added row is accepted
depends on nothing that later changes alter, so ids are known first; a row lives
from its addition to its first deletion; and every rule judges one field, so once
an edit has been accepted all fields are valid, and an earlier edit can only fail
over a stored fault that it leaves in place.  Acceptance is therefore a matter of
the first edit that mends a row, a plain minimum per row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.functions import byte_length, clean_text, in_list, typed_date
from casework.operators.feed import dedupe_feed
from casework.operators.scan import change_bucket, number_in_order
from casework.runtime import cut_lineage
from casework.schema import BYTE_LIMITS, DISSEMINATION_STATUSES, RECORD_STATUSES, USER_ROLES


class Maintained(NamedTuple):
    table: DataFrame    # every row after the changes
    applied: DataFrame  # change_id and row_id, the key of the row added, edited or deleted
    refused: DataFrame  # change_id, op and row_id of the table's other changes


def fits(c: Column, limit: int) -> Column:
    """NULL, or text of at most ``limit`` bytes."""
    return c.isNull() | (byte_length(c) <= limit)


def supplied_values(changes: DataFrame, values: str, fields: dict[str, str]) -> DataFrame:
    """Each field of an after-image, cleaned, with the flag ``<field>__sup``; ``_readable`` is false for a bad date.

    ``fields`` says how each is read: as 'text', 'stripped' text, a 'date' or as it 'is'.
    """
    columns, readable = [], F.lit(True)
    for name, kind in fields.items():
        raw = F.col(values)[name]
        value = raw
        if kind == "date":
            value, bad = typed_date(raw)
            readable = readable & ~F.coalesce(bad, F.lit(False))
        elif kind != "is":
            value = clean_text(raw, strip=kind == "stripped")
        columns += [value.alias(name), raw.isNotNull().alias(f"{name}__sup")]
    return changes.select("change_id", "changed_at", "actor", "op", "row_id", *columns, readable.alias("_readable"))


def all_pass(rules: dict[str, Column]) -> Column:
    out = F.lit(True)
    for rule in rules.values():
        out = out & F.coalesce(rule, F.lit(False))
    return out


def broken_fields(rules: dict[str, Column]) -> Column:
    """The names of the fields whose rule does not hold."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules.items()]))


def passes_as_supplied(rules: dict[str, Column]) -> Column:
    """Whether every supplied field keeps its rule."""
    return all_pass({name: ~F.col(f"{name}__sup") | F.coalesce(rule, F.lit(False)) for name, rule in rules.items()})


def leaves_faults(rules: dict[str, Column], faults: str = "_faults") -> Column:
    """Whether a fault of the stored row is in a field that the edit does not supply."""
    kept = F.array_compact(F.array(*[F.when(~F.col(f"{name}__sup"), F.lit(name)) for name in rules]))
    return F.arrays_overlap(F.col(faults), kept)


def with_new_ids(adds: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``adds`` numbered in change order from the table's largest key on."""
    last = table.agg(F.coalesce(F.max(key), F.lit(0)).alias("_last"))
    return number_in_order(adds.crossJoin(last), ["change_id"], change_bucket(), start=F.col("_last") + 1, out=key).drop("_last")


def last_values(edits: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per row, the last value supplied for each field, as a struct ``_<field>`` that is NULL if there is none."""
    return edits.groupBy(key).agg(*[F.max(F.when(F.col(f"{f}__sup"), F.struct("change_id", F.col(f).alias("v")))).alias(f"_{f}")
                                    for f in fields])


def with_last_values(table: DataFrame, last: DataFrame, key: str, fields: list[str]) -> DataFrame:
    out = table.join(last, key, "left")
    return out.withColumns({f: F.when(F.col(f"_{f}").isNull(), F.col(f)).otherwise(F.col(f"_{f}.v").cast(table.schema[f].dataType))
                            for f in fields}).select(*table.columns)


def _maintain(table: DataFrame, key: str, changes: DataFrame, new: DataFrame, edits: DataFrame, rules: dict[str, Column],
              fields: list[str], allowed: Column | None = None, deletes: DataFrame | None = None) -> Maintained:
    """Apply accepted adds ``new``, ``edits`` and ``deletes`` (change_id, key).

    ``rules`` judge each of ``fields`` that has one; ``allowed`` is a further
    condition on an edit and the columns of the row it names.
    """
    new = cut_lineage(new.select("change_id", *table.columns))
    rows = (table.select(F.lit(None).cast("long").alias("_since"), *table.columns)
            .unionByName(new.withColumnRenamed("change_id", "_since")))
    there = F.col("_since").isNull() | (F.col("_since") < F.col("change_id"))
    applied = [new.select("change_id", F.col(key).alias("row_id"))]
    if deletes is not None:
        gone = cut_lineage(deletes.join(rows.select(key, "_since"), key).where(there)
                           .groupBy(key).agg(F.min("change_id").alias("_until")))
        applied.append(gone.select(F.col("_until").alias("change_id"), F.col(key).alias("row_id")))
    state = rows.select(key, "_since", broken_fields(rules).alias("_faults"), F.struct(*table.columns).alias("_row"))
    live = edits.join(state, key).where(there & F.col("_readable") & passes_as_supplied(rules))
    if deletes is not None:
        live = live.join(gone, key, "left").where(F.col("_until").isNull() | (F.col("change_id") < F.col("_until")))
    if allowed is not None:
        live = live.where(allowed)
    live = cut_lineage(live.withColumn("_mends", ~leaves_faults(rules)).drop("_row", "_faults", "_since"))
    mended = live.where("_mends").groupBy(key).agg(F.min("change_id").alias("_first"))
    accepted = live.join(mended, key).where("change_id >= _first")
    applied.append(accepted.select("change_id", F.col(key).alias("row_id")))
    out = with_last_values(rows.drop("_since"), last_values(accepted, key, fields), key, fields)
    if deletes is not None:
        out = out.join(gone, key, "left_anti")
    done = applied[0]
    for more in applied[1:]:
        done = done.unionByName(more)
    return Maintained(out.select(*table.columns), done,
                      changes.select("change_id", "op", "row_id").join(done.select("change_id"), "change_id", "left_anti"))


def maintain_case_records(case_records: DataFrame, cases: DataFrame, admin_feed: DataFrame) -> Maintained:
    """Add, edit and delete the reports prepared for cases.

    An added record needs a known case and a type; its date defaults to the
    change's time, its status to DRAFT.  Edits replace what they supply, but
    never the case.  Ids run on from the largest stored one.
    """
    changes = dedupe_feed(admin_feed.where(F.col("target") == "case_records"))
    fields = {"case_id": "is", "record_type": "text", "prepared_by": "text", "record_date": "date",
              "description": "stripped", "status": "text"}
    limits = BYTE_LIMITS["case_records"]
    rules = {"record_type": F.col("record_type").isNotNull() & fits(F.col("record_type"), limits["record_type"]),
             "prepared_by": fits(F.col("prepared_by"), limits["prepared_by"]),
             "status": in_list(F.col("status"), RECORD_STATUSES)}
    given = supplied_values(changes, "record_values", fields)
    adds = given.where(F.col("op") == "add").withColumns({
        "record_date": F.when(F.col("record_date__sup"), F.col("record_date")).otherwise(F.col("changed_at")),
        "status": F.when(F.col("status__sup"), F.col("status")).otherwise("DRAFT")})
    new = with_new_ids(adds.where(F.col("_readable") & all_pass(rules)).join(cases.select("case_id"), "case_id", "left_semi"),
                       case_records, "record_id")
    keyed = given.drop("case_id").withColumnRenamed("row_id", "record_id")
    return _maintain(case_records, "record_id", changes, new, keyed.where(F.col("op") == "edit"), rules,
                     ["record_type", "prepared_by", "record_date", "description", "status"],
                     deletes=keyed.where(F.col("op") == "delete").select("change_id", "record_id"))


def new_nominations(cases: DataFrame, changes: DataFrame) -> DataFrame:
    """The additions of nominations that are valid but for the person, who may not be there at the time."""
    given = supplied_values(changes.where(F.col("op") == "add"), "nomination_values", {
        "case_id": "is", "person_id": "is", "nominated_by": "text", "nomination_date": "date", "role_in_case": "text",
        "dissemination_status": "text"})
    limits = BYTE_LIMITS["nominations"]
    adds = given.withColumns({
        "nomination_date": F.when(F.col("nomination_date__sup"), F.col("nomination_date")).otherwise(F.col("changed_at")),
        "dissemination_status": F.when(F.col("dissemination_status__sup"), F.col("dissemination_status")).otherwise("PENDING")})
    return (adds.where(F.col("_readable") & fits(F.col("nominated_by"), limits["nominated_by"])
                       & fits(F.col("role_in_case"), limits["role_in_case"])
                       & in_list(F.col("dissemination_status"), DISSEMINATION_STATUSES))
            .join(cases.select("case_id"), "case_id", "left_semi"))


def maintain_nominations(nominations: DataFrame, cases: DataFrame, persons: DataFrame, admin_feed: DataFrame,
                         person_known: DataFrame | None = None) -> Maintained:
    """Nominate persons in cases, and set the status of nominations, which is all an edit can do.

    Where persons come and go in the same feed, ``person_known`` names the
    additions (change_id) whose person is there at the time; otherwise ``persons`` decides.
    """
    changes = dedupe_feed(admin_feed.where(F.col("target") == "nominations"))
    adds = new_nominations(cases, changes)
    adds = (adds.join(persons.select("person_id"), "person_id", "left_semi") if person_known is None
            else adds.join(person_known.select("change_id"), "change_id", "left_semi"))
    status = F.col("dissemination_status")
    edits = (supplied_values(changes.where(F.col("op") == "edit"), "nomination_values", {"dissemination_status": "text"})
             .where("dissemination_status__sup").withColumnRenamed("row_id", "nomination_id"))
    return _maintain(nominations, "nomination_id", changes, with_new_ids(adds, nominations, "nomination_id"), edits,
                     {"dissemination_status": in_list(status, DISSEMINATION_STATUSES)}, ["dissemination_status"])


def maintain_users(users: DataFrame, admin_feed: DataFrame) -> Maintained:
    """Add and edit accounts, and switch them on or off, but never one's own.

    A username belongs to the first account that takes it, and never changes.
    New accounts are active.
    """
    changes = dedupe_feed(admin_feed.where(F.col("target") == "users"))
    limits = BYTE_LIMITS["users"]
    rules = {"full_name": fits(F.col("full_name"), limits["full_name"]),
             "role": F.col("role").isNotNull() & F.col("role").isin(USER_ROLES)}
    given = supplied_values(changes, "user_values", {"username": "stripped", "full_name": "text", "role": "text", "is_active": "is"})
    adds = (given.where((F.col("op") == "add") & (byte_length(F.col("username")) <= limits["username"]) & all_pass(rules))
            .join(users.select("username"), "username", "left_anti"))
    first = adds.groupBy("username").agg(F.min("change_id").alias("change_id"))
    new = with_new_ids(adds.join(first, ["username", "change_id"], "left_semi").withColumn("is_active", F.lit(1)), users, "user_id")
    own = F.coalesce(F.col("_row.username") == F.col("actor"), F.lit(False))
    switch = ~F.col("is_active__sup") | (F.col("is_active").isin(0, 1) & ~own)
    return _maintain(users, "user_id", changes, new, given.where(F.col("op") == "edit").withColumnRenamed("row_id", "user_id"),
                     rules, ["full_name", "role", "is_active"], allowed=switch)
