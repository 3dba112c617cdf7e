"""Investigators and their persons kept up to date from the administrative feed.

Here decisions hang together.  A national ID belongs to one person at a time, and
is free again once its holder gives it up or is deleted; ids of new rows depend
on how many earlier additions were accepted; and later changes name rows by those
ids.  All changes are therefore decided at once from a guess of which ones are
accepted, and again from the result, until nothing changes.  A decision only
looks at earlier changes, so the end is what one change at a time would give.

Holders are counted, not listed: each accepted change that takes a national ID
adds one to it, each that gives it up takes one off, and a running sum in change
order says how many persons hold it just before any change.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import byte_length, has_letter
from casework.operators.administration import (all_pass, broken_fields, fits, last_values, leaves_faults, passes_as_supplied,
                                               supplied_values, with_last_values)
from casework.operators.feed import dedupe_feed
from casework.operators.scan import change_bucket, max_before, number_in_order, sum_before
from casework.runtime import cut_lineage, written
from casework.schema import BYTE_LIMITS, CNIC_PATTERN

PERSON_FIELDS = ["full_name", "cnic", "contact_number", "address"]
OWN_FIELDS = ["rank", "department", "batch_no"]


class InvestigatorChanges(NamedTuple):
    investigators: DataFrame
    persons: DataFrame
    applied: DataFrame      # change_id and row_id, the investigator added, edited or deleted
    refused: DataFrame      # change_id, op and row_id of the other changes
    nominations: DataFrame  # change_id of the nominations whose person is there at the time


def _referred_persons(t: dict[str, DataFrame], candidates: DataFrame, last_person: int) -> DataFrame:
    """Of ``candidates`` and of persons yet to come, those that stored transfers, nominations or suspects name."""
    named = (t["custody_log"].select(F.explode(F.array("transferred_from_id", "transferred_to_id")).alias("_person"))
             .unionByName(t["nominations"].select(F.col("person_id").alias("_person")))
             .unionByName(t["suspects"].select(F.col("person_id").alias("_person"))))
    known = candidates.select("_person").distinct().withColumn("_candidate", F.lit(True))
    return named.join(known, "_person", "left").where((F.col("_person") > last_person) | F.col("_candidate")).select("_person").distinct()


def maintain_investigators(t: dict[str, DataFrame], admin_feed: DataFrame, nominations: DataFrame | None = None) -> InvestigatorChanges:
    """Register, edit and delete investigators together with their persons, in change order.

    ``t`` has persons, investigators, suspects, assignments, custody_log and
    nominations.  A person that anything refers to is never deleted.
    ``nominations`` (change_id, person_id) are valid nominations of the same
    feed: they need a person who is there, and then keep that person.
    """
    changes = dedupe_feed(admin_feed.where(F.col("target") == "investigators"))
    given = supplied_values(changes.where(F.col("op").isin("add", "edit", "delete")), "investigator_values", {
        "full_name": "stripped", "cnic": "stripped"} | {f: "text" for f in [*PERSON_FIELDS[2:], *OWN_FIELDS]})
    limits = BYTE_LIMITS["persons"] | BYTE_LIMITS["investigators"]
    rules = {f: fits(F.col(f), limits[f]) for f in [*PERSON_FIELDS, *OWN_FIELDS]}
    rules["full_name"] = byte_length(F.col("full_name")) <= limits["full_name"]
    rules["cnic"] = F.col("cnic").rlike(CNIC_PATTERN)
    is_add, is_edit, is_delete = (F.col("op") == op for op in ("add", "edit", "delete"))
    valid = F.when(is_add, all_pass(rules) & has_letter(F.col("full_name"))).when(is_edit, passes_as_supplied(rules)).otherwise(True)
    supplied = [f"{f}__sup" for f in [*PERSON_FIELDS, *OWN_FIELDS]]
    base = cut_lineage(given.select("change_id", "op", "row_id", *PERSON_FIELDS, *OWN_FIELDS, *supplied,
                                    F.coalesce(valid, F.lit(False)).alias("_valid")))

    last_person, last_id = (t["persons"].agg(F.coalesce(F.max("person_id"), F.lit(0)).alias("p"))
                            .crossJoin(t["investigators"].agg(F.coalesce(F.max("investigator_id"), F.lit(0)).alias("i"))).first())
    # Stored rows that the feed names, with their persons; a row without a person can't change.
    asked = base.where(~is_add).select(F.col("row_id").alias("investigator_id")).distinct()
    stored = cut_lineage(
        t["investigators"].join(asked, "investigator_id", "left_semi").join(t["persons"], "person_id")
        .select(F.col("investigator_id").alias("_row"), F.col("person_id").alias("_person"), F.lit(None).cast("long").alias("_since"),
                F.col("cnic").alias("_cnic0"), broken_fields(rules).alias("_faults")))
    leavers = base.where(is_delete).select(F.col("row_id").alias("_row")).distinct()
    kept_persons = cut_lineage(_referred_persons(t, stored.join(leavers, "_row", "left_semi"), last_person)
                               .withColumn("_referred", F.lit(True)))
    assigned = cut_lineage(t["assignments"].select(F.col("investigator_id").alias("_row")).join(leavers, "_row", "left_semi")
                           .distinct().withColumn("_assigned", F.lit(True)))
    # National IDs come free and are taken only among those in the feed and those of the rows it names.
    values = base.select(F.col("cnic").alias("_id")).unionByName(stored.select(F.col("_cnic0").alias("_id"))).distinct()
    holders = cut_lineage(t["persons"].select(F.col("cnic").alias("_id")).join(values, "_id", "left_semi")
                          .groupBy("_id").agg(F.count(F.lit(1)).alias("_holders")))
    nominated = None if nominations is None else cut_lineage(nominations.select("change_id", F.col("person_id").alias("_person")))
    guess = base.select("change_id", F.col("_valid").alias("_acc"))
    if nominated is not None:
        guess = guess.unionByName(nominated.select("change_id", F.lit(True).alias("_acc")))
    guess = cut_lineage(guess)

    while True:
        d = base.join(guess, "change_id")
        new = number_in_order(d.where(is_add & F.col("_acc")), ["change_id"], change_bucket(), out="_n").select(
            (F.col("_n") + last_id).alias("_row"), (F.col("_n") + last_person).alias("_person"), F.col("change_id").alias("_since"),
            F.col("cnic").alias("_cnic0"), F.array().cast("array<string>").alias("_faults"))
        new = cut_lineage(new)
        named = d.where(~is_add).withColumn("_row", F.col("row_id")).join(stored.unionByName(new), "_row", "left")
        there = F.col("_person").isNotNull() & (F.col("_since").isNull() | (F.col("_since") < F.col("change_id")))
        named = named.withColumn("_there", there).withColumn("_done", F.col("_acc") & there)
        named = max_before(named, "_row", {
            "_before": F.when(F.col("_done") & is_edit & F.col("cnic__sup"), F.struct("change_id", F.col("cnic").alias("v"))),
            "_gone": F.col("_done") & is_delete, "_mended": F.col("_done") & is_edit})
        own = F.when(F.col("_before").isNull(), F.col("_cnic0")).otherwise(F.col("_before.v"))
        named = named.withColumn("_own", own).withColumn(
            "_there", F.col("_there") & ~F.coalesce("_gone", F.lit(False))).withColumn("_done", F.col("_done") & F.col("_there"))
        adds = d.where(is_add).withColumns({"_done": F.col("_acc"), "_there": F.lit(True)})
        d = cut_lineage(named.unionByName(adds, allowMissingColumns=True).withColumn(
            "_result", F.when(is_add | F.col("cnic__sup"), F.col("cnic")).when(is_edit, F.col("_own"))))

        # One row for the ID a change results in, and one for the ID it gives up.
        moved = F.col("_done") & ~F.col("_result").eqNullSafe(F.col("_own"))
        steps = d.select("change_id", F.explode(F.array(
            F.struct(F.col("_result").alias("_id"), F.when(moved, 1).otherwise(0).alias("_step"), F.lit(True).alias("_claims")),
            F.struct(F.when(moved, F.col("_own")).alias("_id"), F.lit(-1).alias("_step"), F.lit(False).alias("_claims")))).alias("s"))
        counts = sum_before(steps.select("change_id", "s.*").where("_id IS NOT NULL"), "_id", {"_moves": "_step"})
        counts = counts.where("_claims").join(holders, "_id", "left").select(
            "change_id", (F.coalesce("_holders", F.lit(0)) + F.col("_moves")).alias("_held"))
        d = d.join(counts, "change_id", "left")
        others = F.coalesce("_held", F.lit(0)) - F.coalesce((F.col("_result") == F.col("_own")).cast("int"), F.lit(0))

        d = d.join(kept_persons, "_person", "left").join(assigned, "_row", "left")
        blocked = F.col("_referred").isNotNull() | F.col("_assigned").isNotNull()
        if nominated is not None:
            # Persons as nominations and deletes see them, in change order.
            seen = nominated.join(guess, "change_id").select("change_id", "_person", F.col("_acc").alias("_nominates"), F.lit(False).alias("_leaves"))
            seen = seen.unionByName(d.where(is_delete & F.col("_person").isNotNull()).select(
                "change_id", "_person", F.lit(False).alias("_nominates"), F.col("_done").alias("_leaves")))
            seen = cut_lineage(max_before(seen, "_person", {"_nominated": F.col("_nominates"), "_left": F.col("_leaves")})
                               .select("change_id", "_person", "_nominated", "_left"))
            d = d.join(seen.select("change_id", "_nominated"), "change_id", "left")
            blocked = blocked | F.coalesce("_nominated", F.lit(False))
        mends = ~leaves_faults(rules) | F.coalesce("_mended", F.lit(False))
        decision = F.col("_valid") & F.col("_there") & (F.when(is_add, others == 0).when(is_edit, mends & (others == 0)).otherwise(~blocked))
        decided = d.select("change_id", F.coalesce(decision, F.lit(False)).alias("_new"))
        if nominated is not None:
            persons = (t["persons"].select(F.col("person_id").alias("_person")).join(nominated.select("_person"), "_person", "left_semi")
                       .withColumn("_since", F.lit(None).cast("long")).unionByName(new.select("_person", "_since")))
            here = (nominated.join(persons, "_person").where(F.col("_since").isNull() | (F.col("_since") < F.col("change_id")))
                    .select("change_id").join(seen.where(F.coalesce("_left", F.lit(False))), "change_id", "left_anti"))
            decided = decided.unionByName(nominated.select("change_id").join(here.withColumn("_here", F.lit(True)), "change_id", "left")
                                          .select("change_id", F.col("_here").isNotNull().alias("_new")))
        decided = written(decided.join(guess, "change_id"), "decisions")
        settled = decided.where("_new <> _acc").limit(1).count() == 0
        guess = decided.select("change_id", F.col("_new").alias("_acc"))
        if settled:
            break

    done = d.join(guess.where("_acc").select("change_id"), "change_id", "left_semi")
    numbered = new.select(F.col("_since").alias("change_id"), F.col("_row").alias("investigator_id"), F.col("_person").alias("person_id"))
    added = cut_lineage(done.where(is_add).drop("_row", "_person").join(numbered, "change_id"))
    touched = cut_lineage(done.where(~is_add).withColumnRenamed("_row", "investigator_id").withColumnRenamed("_person", "person_id"))
    gone = touched.where(is_delete).select("investigator_id", "person_id")

    def updated(table: str, key: str, fields: list[str]) -> DataFrame:
        rows = t[table].unionByName(added.select(*t[table].columns)).join(gone.select(key), key, "left_anti")
        return with_last_values(rows, last_values(touched.where(is_edit), key, fields), key, fields)

    applied = added.select("change_id", F.col("investigator_id").alias("row_id")).unionByName(
        touched.select("change_id", F.col("investigator_id").alias("row_id")))
    return InvestigatorChanges(
        updated("investigators", "investigator_id", OWN_FIELDS), updated("persons", "person_id", PERSON_FIELDS), applied,
        changes.select("change_id", "op", "row_id").join(applied.select("change_id"), "change_id", "left_anti"),
        guess.where("_acc").join(base.select("change_id"), "change_id", "left_anti").select("change_id"))


def investigator_profiles(done: InvestigatorChanges) -> DataFrame:
    """Every investigator with the values of its person, NULL if there is none."""
    return done.investigators.join(done.persons, "person_id", "left").select(
        "investigator_id", "person_id", *PERSON_FIELDS, *OWN_FIELDS)
