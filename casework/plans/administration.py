"""Applying the whole administrative feed: one outcome per change, and the six tables it alters."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators import feed
from casework.operators.administration import maintain_case_records, maintain_nominations, maintain_users, new_nominations
from casework.operators.clues import maintain_clues
from casework.operators.investigators import maintain_investigators
from casework.runtime import cut_lineage


class AppliedFeed(NamedTuple):
    outcomes: DataFrame           # change_id, target, outcome, row_id
    tables: dict[str, DataFrame]  # the altered tables


def apply_admin_feed(t: dict[str, DataFrame], admin_feed: DataFrame) -> AppliedFeed:
    """Judge every change by its account's role, then apply the allowed ones in change order.

    The outcome is 'applied', the reason why the account may not make the
    change, or 'invalid'.  Accounts count as they were before the feed.  Persons
    registered in the feed can be nominated in it, and a nominated person stays.
    """
    changes = cut_lineage(feed.dedupe_feed(admin_feed))
    judged = cut_lineage(feed.authorize_requests(changes, t["users"], feed.ADMIN_PERMISSIONS).select("change_id", "allowed", "reason"))
    allowed = cut_lineage(changes.join(judged.where("allowed").select("change_id"), "change_id", "left_semi"))
    candidates = new_nominations(t["cases"], allowed.where(F.col("target") == "nominations")).select("change_id", "person_id")
    people = maintain_investigators(t, allowed, candidates)
    nominations = maintain_nominations(t["nominations"], t["cases"], t["persons"], allowed, people.nominations)
    records = maintain_case_records(t["case_records"], t["cases"], allowed)
    users = maintain_users(t["users"], allowed)
    clues = maintain_clues(t["clues"], t["cases"], t["evidence"], allowed)
    applied = people.applied
    for done in (nominations, records, users, clues):
        applied = applied.unionByName(done.applied)
    outcomes = (changes.select("change_id", "target").join(judged, "change_id")
                .join(applied.withColumn("_applied", F.lit(True)), "change_id", "left")
                .select("change_id", "target", F.when(~F.col("allowed"), F.col("reason")).when(F.col("_applied"), "applied")
                        .otherwise("invalid").alias("outcome"), "row_id"))
    return AppliedFeed(outcomes, {"persons": people.persons, "investigators": people.investigators, "nominations": nominations.table,
                                  "case_records": records.table, "users": users.table, "clues": clues.clues})
