"""Lookups in which one key holds most rows.  All rows are made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import table
from casework.functions import DASH
from casework.operators import registers, scan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark, monkeypatch, how):
    monkeypatch.setattr(scan, "LOOKED_UP_AT_ONCE", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.range(3000).select("id", F.expr("CASE WHEN id < 1000 THEN 1 WHEN id < 2000 THEN NULL ELSE id END").alias("k"))
        names = spark.createDataFrame([(1, "one"), (1, "uno"), (2500, "other"), (None, "none")], "k bigint, name string")
        found = scan.look_up(rows, "k", names, how).withColumn("task", F.spark_partition_id()).collect()
        assert Counter((r.id, r.k, r.name) for r in found) == Counter(tuple(r) for r in rows.join(names, "k", how).select("id", "k", "name").collect())
        assert len({r.task for r in found if r.k == 1}) > 4
        assert how == "inner" or len({r.task for r in found if r.k is None}) > 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_custody_report_deals_out_the_transfers_of_a_frequent_person(spark, monkeypatch):
    monkeypatch.setattr(scan, "LOOKED_UP_AT_ONCE", 2)
    log = table(spark, "custody_log", [{"transfer_id": i, "evidence_id": 1, "transferred_to_id": 1, "transferred_from_id": 2 if i % 2 else None}
                                       for i in range(8)])
    persons = table(spark, "persons", [{"person_id": 1, "full_name": "Store Keeper"}, {"person_id": 2, "full_name": "Made Up"}])
    report = registers.custody_report(log, table(spark, "evidence", [{"evidence_id": 1, "type": "OTHER"}]), persons)
    assert "_pieces" in report._jdf.queryExecution().executedPlan().toString()
    assert [(r.transfer_id, r.from_name, r.to_name) for r in report.collect()] == [
        (i, "Made Up" if i % 2 else DASH, "Store Keeper") for i in range(8)]
