"""People registered twice: who they are together, and merging them into one.

Equal name and phone number put people into one group, whose smallest id stands
for all.  A group is only ever a grouped minimum, never a list of pairs, so a
name and number that very many rows share costs no more than others.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.links import person_likeness
from casework.runtime import written


def repeated_persons(persons: DataFrame) -> DataFrame:
    """person_id and kept_id, the smallest id of the same person, for all who have a smaller one."""
    likeness = person_likeness(persons)
    first = likeness.groupBy("norm_name", "phone_digits").agg(F.min("person_id").alias("kept_id"))
    return (likeness.join(first, ["norm_name", "phone_digits"]).where("kept_id < person_id")
            .groupBy("person_id").agg(F.min("kept_id").alias("kept_id")))


def redirected(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``df`` with the ids in ``column`` that ``merged`` (old id, new id) lists replaced; the rest stays."""
    old, new = merged.columns
    names = merged.select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    return (df.join(names, F.col(column) == F.col("_old"), "left")
            .withColumn(column, F.coalesce("_new", column)).drop("_old", "_new"))


def case_involvement(t: dict[str, DataFrame]) -> DataFrame:
    """Everyone involved in a case, with all their roles in alphabetical order.

    Roles are investigator, suspect, handler (sender or receiver of the case's
    evidence) and nominee.  People registered twice count as one.  Rows without a
    case or person, or whose evidence, investigator or suspect does not exist,
    give no role.
    """
    owner = t["evidence"].select("evidence_id", "case_id").distinct()
    transfers = t["custody_log"]
    # The log is reduced to who handled what before anything is joined.
    handled = (transfers.select("evidence_id", F.explode(F.array("transferred_from_id", "transferred_to_id")).alias("person_id"))
               .where("person_id IS NOT NULL").distinct())
    roles = {
        "investigator": t["assignments"].join(t["investigators"].select("investigator_id", "person_id"), "investigator_id"),
        "suspect": (t["evidence_links"].select("evidence_id", "suspect_id")
                    .join(t["suspects"].select("suspect_id", "person_id"), "suspect_id").join(owner, "evidence_id")),
        "handler": handled.join(owner, "evidence_id"),
        "nominee": t["nominations"],
    }
    involved = reduce(DataFrame.unionByName, [df.select("case_id", "person_id", F.lit(role).alias("role")).distinct()
                                              for role, df in roles.items()])
    return (redirected(involved.where("case_id IS NOT NULL AND person_id IS NOT NULL"), "person_id", repeated_persons(t["persons"]))
            .groupBy("case_id", "person_id").agg(F.sort_array(F.collect_set("role")).alias("roles")))


class Merged(NamedTuple):
    tables: dict[str, DataFrame]
    merged: DataFrame  # person_id and the kept_id that it was merged into
    kept_apart: DataFrame  # the same for those whom a locked transfer names


def _one_each(people: DataFrame, key: str, persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Only the smallest ``key`` of every existing person, and a table from each dropped key to it."""
    first = (people.join(persons.select("person_id"), "person_id", "left_semi")
             .groupBy("person_id").agg(F.min(key).alias("_first")))
    ids = people.select("person_id", key).join(first, "person_id").where(F.col(key) > F.col("_first"))
    dropped = written(ids.groupBy(key).agg(F.min("_first").alias("_first")), f"merged-{key}")
    return people.join(dropped, key, "left_anti").select(*people.columns), dropped


def _one_per_pair(df: DataFrame, parent: str, key: str, dropped: DataFrame, existing: DataFrame) -> DataFrame:
    """``df`` with dropped keys redirected; of rows that then name the same pair, that with the smallest key before stays."""
    moved = redirected(df.withColumn("_before", F.col(key)), key, dropped)
    known = moved.join(existing.select(key), key, "left_semi")
    row = F.struct("_before", *[c for c in df.columns if c not in (parent, key)])
    one = known.groupBy(parent, key).agg(F.min(row).alias("_row")).select(parent, key, "_row.*").select(*df.columns)
    return one.unionByName(moved.join(existing.select(key), key, "left_anti").select(*df.columns))


def merge_duplicate_persons(t: dict[str, DataFrame]) -> Merged:
    """Merge people registered twice into the one with the smallest id, and redirect all that refers to them.

    Someone whom a locked transfer names is never merged away, as locked rows
    cannot change.  A person keeps one investigator and one suspect, which take
    over the assignments and evidence links of the others.  Rows that refer to
    nobody who exists stay as they are.
    """
    log = t["custody_log"]
    locked = (log.where("is_locked = 'Y'").select(F.explode(F.array("transferred_from_id", "transferred_to_id")).alias("person_id"))
              .where("person_id IS NOT NULL").distinct().withColumn("_locked", F.lit(True)))
    repeated = written(repeated_persons(t["persons"]).join(locked, "person_id", "left"), "repeated-persons")
    merged = repeated.where("_locked IS NULL").drop("_locked")
    persons = t["persons"].join(merged, "person_id", "left_anti")
    person_of = lambda name: redirected(t[name], "person_id", merged)
    investigators, old_investigators = _one_each(person_of("investigators"), "investigator_id", persons)
    suspects, old_suspects = _one_each(person_of("suspects"), "suspect_id", persons)
    tables = {
        "persons": persons, "investigators": investigators, "suspects": suspects,
        "assignments": _one_per_pair(t["assignments"], "case_id", "investigator_id", old_investigators, investigators),
        "evidence_links": _one_per_pair(t["evidence_links"], "evidence_id", "suspect_id", old_suspects, suspects),
        "custody_log": redirected(redirected(log, "transferred_from_id", merged), "transferred_to_id", merged),
        "nominations": person_of("nominations"),
    }
    return Merged({name: df.select(*t[name].columns) for name, df in tables.items()}, merged,
                  repeated.where("_locked").drop("_locked"))


def merged_profiles(t: dict[str, DataFrame], merged: DataFrame) -> DataFrame:
    """One row per person in the merged tables ``t``: the ids merged into it and how many rows refer to it."""
    count = lambda df, key, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    named = F.array_distinct(F.array("transferred_from_id", "transferred_to_id"))
    transfers = count(t["custody_log"].select(F.explode(named).alias("person_id")), "person_id", "n_transfers")
    one = lambda name, key: (t[name].where("person_id IS NOT NULL").groupBy("person_id").agg(F.min(key).alias(key)))
    ids = merged.groupBy(F.col("kept_id").alias("person_id")).agg(F.sort_array(F.collect_set("person_id")).alias("merged_ids"))
    counts = ["n_assignments", "n_links", "n_transfers", "n_nominations"]
    return (t["persons"].select("person_id").distinct().join(ids, "person_id", "left")
            .join(one("investigators", "investigator_id"), "person_id", "left").join(one("suspects", "suspect_id"), "person_id", "left")
            .join(count(t["assignments"], "investigator_id", "n_assignments"), "investigator_id", "left")
            .join(count(t["evidence_links"], "suspect_id", "n_links"), "suspect_id", "left")
            .join(transfers, "person_id", "left").join(count(t["nominations"], "person_id", "n_nominations"), "person_id", "left")
            .select("person_id", F.coalesce("merged_ids", F.array().cast("array<long>")).alias("merged_ids"),
                    "investigator_id", "suspect_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]))
