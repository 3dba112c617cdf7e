"""Relationships across cases: suspects shared between cases, linked-case clusters and
persons registered twice.

Pair outputs are produced by an equi-self-join on the grouping value after the
inputs are reduced to distinct (group, member) rows; with adaptive execution
a hot group's join partition is split by Spark's skew-join handling.  Cluster
labels come from min-label propagation over the case–suspect graph, with a
reliable checkpoint per round so the plan stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.functions import collapse_space
from casework.runtime import cut_lineage


def _case_suspect_pairs(evidence_links: DataFrame, evidence: DataFrame) -> DataFrame:
    """Distinct (case_id, suspect_id) for links whose evidence exists."""
    return (evidence_links.select("evidence_id", "suspect_id")
            .join(evidence.select("evidence_id", "case_id"), "evidence_id")
            .select("case_id", "suspect_id").distinct())


def suspect_co_links(evidence_links: DataFrame, evidence: DataFrame) -> DataFrame:
    """Pairs of suspects tied to evidence of the same case, with their shared cases."""
    cs = _case_suspect_pairs(evidence_links, evidence)
    a = cs.select("case_id", F.col("suspect_id").alias("suspect_a"))
    b = cs.select("case_id", F.col("suspect_id").alias("suspect_b"))
    return (a.join(b, "case_id").where(F.col("suspect_a") < F.col("suspect_b"))
            .groupBy("suspect_a", "suspect_b")
            .agg(F.count(F.lit(1)).alias("n_shared_cases"), F.min("case_id").alias("first_case")))


def case_link_components(evidence_links: DataFrame, evidence: DataFrame) -> DataFrame:
    """Clusters of cases connected through shared suspects.

    Every case that has a link is a node; the component id is the smallest case
    id reachable through suspects.  Each round moves labels case -> suspect ->
    case by two grouped minimums, then jumps each label to its own label's
    label (a label is always a case of the same component), which shortens long
    chains geometrically.  Rounds repeat until no label changes.
    """
    cs = cut_lineage(_case_suspect_pairs(evidence_links, evidence))
    labels = cs.select("case_id").distinct().withColumn("label", F.col("case_id"))
    while True:
        suspect_label = (cs.join(labels, "case_id").groupBy("suspect_id")
                         .agg(F.min("label").alias("s_label")))
        moved = (cs.join(suspect_label, "suspect_id").groupBy("case_id")
                 .agg(F.min("s_label").alias("label")))
        hop = moved.select(F.col("case_id").alias("label"), F.col("label").alias("_hop"))
        new = (moved.join(hop, "label", "left")
               .select("case_id", F.least("label", F.coalesce("_hop", "label")).alias("label")))
        new = cut_lineage(new)
        changed = (new.alias("n").join(labels.alias("o"), "case_id")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select("case_id", F.col("label").alias("component_id"), "component_size"))


def person_likeness(persons: DataFrame) -> DataFrame:
    """person_id with the normalized name and phone digits by which repeated registrations are known."""
    return (persons.select("person_id",
                           F.lower(collapse_space(F.col("full_name"))).alias("norm_name"),
                           F.regexp_replace(F.col("contact_number"), r"\P{Nd}", "")
                           .alias("phone_digits"))
            .where(F.col("phone_digits").isNotNull() & (F.col("phone_digits") != "")
                   & F.col("norm_name").isNotNull()))


def duplicate_person_candidates(persons: DataFrame) -> DataFrame:
    """Pairs of persons with the same normalized name and the same phone digits."""
    p = person_likeness(persons)
    a = p.select(F.col("person_id").alias("person_a"), "norm_name", "phone_digits")
    b = p.select(F.col("person_id").alias("person_b"), "norm_name", "phone_digits")
    return (a.join(b, ["norm_name", "phone_digits"])
            .where(F.col("person_a") < F.col("person_b"))
            .select("person_a", "person_b", "norm_name", "phone_digits"))
