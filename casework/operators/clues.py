"""Clues kept up to date from the administrative feed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import byte_length, clean_text, typed_date
from casework.operators.feed import dedupe_feed
from casework.operators.scan import change_bucket, number_in_order
from casework.runtime import cut_lineage
from casework.schema import BYTE_LIMITS


class ClueChanges(NamedTuple):
    clues: DataFrame
    refused: DataFrame
    applied: DataFrame  # change_id and row_id, the clue added or deleted


def maintain_clues(clues: DataFrame, cases: DataFrame, evidence: DataFrame,
                   admin_feed: DataFrame) -> ClueChanges:
    """Add and delete clues in change order; the clues that remain, and the changes refused.

    An added clue needs a known case, a known item or none, and a description.
    It gets the next id above the largest stored one, and a later change may
    delete it by that id.  Clues are never edited, and ids are never used again.
    """
    changes = dedupe_feed(admin_feed.where(F.col("target") == "clues"))
    v, limits = F.col("clue_values"), BYTE_LIMITS["clues"]
    found, bad_date = typed_date(v["discovery_date"])
    adds = (changes.where(F.col("op") == "add")
            .select("change_id", v["case_id"].alias("case_id"), v["evidence_id"].alias("evidence_id"),
                    clean_text(v["description"], strip=True).alias("description"),
                    found.alias("discovery_date"), F.coalesce(bad_date, F.lit(False)).alias("_bad"),
                    clean_text(v["recorded_by"], strip=False).alias("recorded_by"))
            .where(~F.col("_bad") & (byte_length(F.col("description")) <= limits["description"])
                   & (F.col("recorded_by").isNull()
                      | (byte_length(F.col("recorded_by")) <= limits["recorded_by"])))
            .join(cases.select("case_id"), "case_id", "left_semi"))
    items = adds.select("evidence_id").join(evidence.select("evidence_id"), "evidence_id", "left_semi")
    adds = (adds.join(items.distinct().withColumn("_item", F.lit(True)), "evidence_id", "left")
            .where(F.col("evidence_id").isNull() | F.col("_item")))
    last_id = clues.agg(F.coalesce(F.max("clue_id"), F.lit(0)).alias("_last"))
    new = cut_lineage(number_in_order(adds.crossJoin(last_id), ["change_id"], change_bucket(),
                                      start=F.col("_last") + 1, out="clue_id"))

    # A clue can go once it is there; the first such change removes it.
    there = (clues.select("clue_id", F.lit(None).cast("long").alias("_since"))
             .unionByName(new.select("clue_id", F.col("change_id").alias("_since"))))
    gone = cut_lineage(
        changes.where(F.col("op") == "delete").select("change_id", F.col("row_id").alias("clue_id"))
        .join(there, "clue_id").where(F.col("_since").isNull() | (F.col("_since") < F.col("change_id")))
        .groupBy("clue_id").agg(F.min("change_id").alias("change_id")))
    remaining = (clues.unionByName(new.select(*clues.columns))
                 .join(gone.select("clue_id"), "clue_id", "left_anti").select(*clues.columns))
    applied = (new.select("change_id", F.col("clue_id").alias("row_id"))
               .unionByName(gone.select("change_id", F.col("clue_id").alias("row_id"))))
    return ClueChanges(remaining, changes.join(applied.select("change_id"), "change_id", "left_anti")
                       .select("change_id", "op", "row_id", "clue_values"), applied)
