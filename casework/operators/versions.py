"""Every version of an edited row, with the period in which it held.

Edits can arrive late: at any instant, the accepted edit with the largest change
id among those stamped by then is in force.  An edit therefore holds from its own
time to the earliest time of all edits with larger change ids, and never holds if
one of them is stamped as early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casework.operators.resolve import merged
from casework.operators.scan import change_bucket, crowded_keys, key_ranges, number_in_order


def _until_replaced(edits: DataFrame, key: str, crowded: list) -> DataFrame:
    """``edits`` with ``valid_to``, the least ``changed_at`` of the row's edits with larger change ids.

    The edits of ``crowded`` rows are split into ranges of change ids, and each
    range's minimum is carried to the ranges before it, so that they spread over tasks.
    """
    d = edits.withColumn("_bucket", key_ranges(key, change_bucket(), crowded))
    backwards = lambda w, order: w.orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    together = [key, "_bucket"] if crowded else [key]
    d = d.withColumn("_later", F.min("changed_at").over(backwards(Window.partitionBy(*together), "change_id")))
    if not crowded:
        return d.withColumnRenamed("_later", "valid_to").drop("_bucket")
    carry = (d.where(F.col(key).isin(crowded)).groupBy(key, "_bucket").agg(F.min("changed_at").alias("_least"))
             .select(key, "_bucket", F.min("_least").over(backwards(Window.partitionBy(key), "_bucket")).alias("_carried")))
    return (d.join(carry, [key, "_bucket"], "left")
            .withColumn("valid_to", F.least("_later", "_carried")).drop("_bucket", "_later", "_carried"))


def row_versions(stored: DataFrame, decisions: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """version, change_id, valid_from, valid_to and all columns of ``stored`` for each version that ever held.

    The stored row is version 1, without change id and start; the latest version
    has no end.  ``decisions`` are the row's edits with their outcome and the
    values of ``fields`` after them; other columns never change.
    """
    stored = stored.dropDuplicates([key])
    accepted = decisions.where("_acc").select(key, "change_id", "changed_at", *[merged(f).alias(f) for f in fields])
    crowded = crowded_keys(accepted, key)
    held = _until_replaced(accepted, key, crowded).where("valid_to IS NULL OR changed_at < valid_to")
    fixed = stored.select(key, *[c for c in stored.columns if c != key and c not in fields])
    edited = (number_in_order(held, ["change_id"], change_bucket(), [key], start=2, out="version", crowded=crowded)
              .withColumnRenamed("changed_at", "valid_from").join(fixed, key))
    first = accepted.groupBy(key).agg(F.min("changed_at").alias("valid_to"))
    columns = [key, "version", "change_id", "valid_from", "valid_to", *[c for c in stored.columns if c != key]]
    original = (stored.join(first, key, "left").withColumn("version", F.lit(1).cast("long"))
                .withColumn("change_id", F.lit(None).cast("long"))
                .withColumn("valid_from", F.lit(None).cast(accepted.schema["changed_at"].dataType)))
    return original.select(columns).unionByName(edited.select(columns))
