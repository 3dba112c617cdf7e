"""Moving archived cases out of the working tables with all that belongs to them.

No row that stays may refer to a row that moves.  A clue can cite another case's
evidence and a lab request another item's state, so a case can only move if the
cases of all such rows move too.  Starting from all archived cases, those that a
staying row refers to are held back, then those that these refer to, and so on:
what is left is the largest set that can move.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.runtime import cut_lineage, written

#: Tables whose rows belong to the case they name, and those that belong to the case of the evidence they name.
BY_CASE = ["cases", "assignments", "evidence", "clues", "case_records", "nominations"]
BY_EVIDENCE = ["evidence_links", "custody_log", "lab_requests", "physical_states"]


class Archived(NamedTuple):
    moved: dict[str, DataFrame]
    kept: dict[str, DataFrame]
    held_back: DataFrame  # case_id of the archived cases that stay


def _dependencies(t: dict[str, DataFrame]) -> DataFrame:
    """referring and referred: the case of a row (NULL if it has none) that refers to another case's row."""
    owner = t["evidence"].select(F.col("evidence_id"), F.col("case_id").alias("referred"))
    clues = t["clues"].select(F.col("case_id").alias("referring"), "evidence_id").join(owner, "evidence_id").select("referring", "referred")
    states = t["physical_states"].select("state_id", "evidence_id").join(owner, "evidence_id").select("state_id", "referred")
    requests = (t["lab_requests"].where("state_id IS NOT NULL").select("state_id", "evidence_id")
                .join(owner.withColumnRenamed("referred", "referring"), "evidence_id", "left").join(states, "state_id")
                .select("referring", "referred"))
    return clues.unionByName(requests).where(~F.col("referring").eqNullSafe(F.col("referred"))).distinct()


def archive_cases(t: dict[str, DataFrame]) -> Archived:
    """Split the ten tables that hold cases and their belongings into rows that move and rows that stay.

    Rows whose case or evidence does not exist stay, and hold back what they refer to.
    """
    archived = cut_lineage(t["cases"].where(F.col("current_status") == "ARCHIVED").select("case_id").distinct())
    needs = _dependencies(t).join(archived.withColumnRenamed("case_id", "referred"), "referred", "left_semi")
    inside = archived.select(F.col("case_id").alias("referring"), F.lit(True).alias("_archived"))
    needs = cut_lineage(needs.join(inside, "referring", "left"))
    held = written(needs.where("_archived IS NULL").select(F.col("referred").alias("case_id")).distinct(), "held-cases")
    links, latest = needs.where("_archived").select("referring", "referred"), held
    while latest.limit(1).count():  # as many rounds as the longest chain of references has cases
        latest = written(links.join(latest.withColumnRenamed("case_id", "referring"), "referring", "left_semi")
                         .select(F.col("referred").alias("case_id")).distinct().join(held, "case_id", "left_anti"), "held-cases")
        held = written(held.unionByName(latest), "held-cases")
    # Written tables have a known size: those of few keys are broadcast, so that the rows to split stay where they are.
    moving = written(archived.join(held, "case_id", "left_anti"), "moving-cases")
    evidence = written(t["evidence"].join(moving, "case_id", "left_semi").select("evidence_id").distinct(), "moving-evidence")
    keys = {name: ("case_id", moving) for name in BY_CASE} | {name: ("evidence_id", evidence) for name in BY_EVIDENCE}
    split = lambda how: {name: t[name].join(ids, key, how).select(*t[name].columns) for name, (key, ids) in keys.items()}
    return Archived(split("left_semi"), split("left_anti"), held)
