"""Measured states of evidence items, and the lab requests that cite them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.operators.scan import latest_before


def evidence_degradation(physical_states: DataFrame) -> DataFrame:
    """How each item's measured quantity developed, and how often it rose.

    A rise points to a wrong reading or to tampering.  Rows without a date or
    a finite quantity are left out.
    """
    quantity = F.col("quantity_remaining")
    finite = F.abs(quantity) < float("inf")
    s = (physical_states.where(F.col("measurement_date").isNotNull() & finite)
         .select("evidence_id", "measurement_date", "state_id", "quantity_remaining"))
    s = latest_before(s, "evidence_id", {"before": (F.lit(True), quantity)},
                      ["measurement_date", "state_id"], F.year("measurement_date"))
    ends = F.struct("measurement_date", "state_id", "quantity_remaining")
    days = F.timestamp_diff("MICROSECOND", F.col("first_date"), F.col("last_date")) / 86_400e6
    return (s.groupBy("evidence_id")
            .agg(F.count(F.lit(1)).alias("n_measurements"), F.min(ends).alias("_a"), F.max(ends).alias("_z"),
                 F.count_if(quantity > F.col("before.v")).alias("n_rises"))
            .select("evidence_id", "n_measurements",
                    F.col("_a.measurement_date").alias("first_date"),
                    F.col("_a.quantity_remaining").alias("first_quantity"),
                    F.col("_z.measurement_date").alias("last_date"),
                    F.col("_z.quantity_remaining").alias("last_quantity"), "n_rises")
            .withColumn("change_per_day", F.when(days > 0, (F.col("last_quantity") - F.col("first_quantity")) / days))
            .select("evidence_id", "n_measurements", "first_date", "first_quantity", "last_date",
                    "last_quantity", "change_per_day", "n_rises"))


def lab_state_mismatches(lab_requests: DataFrame, physical_states: DataFrame) -> DataFrame:
    """Lab requests citing a physical state that does not exist or belongs to another item."""
    measured = physical_states.select("state_id", F.col("evidence_id").alias("_item"), F.lit(True).alias("_known"))
    problem = (F.when(F.col("_known").isNull(), "missing")
               .when(~F.col("_item").eqNullSafe(F.col("evidence_id")), "other_item"))
    return (lab_requests.where(F.col("state_id").isNotNull()).select("request_id", "evidence_id", "state_id")
            .join(measured, "state_id", "left")
            .select("request_id", "evidence_id", "state_id", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
