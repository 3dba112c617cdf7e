"""Jobs that write tables put them where the caller says, in the order that reads profit from."""

import glob

import duckdb

from casework.plans import queries as Q


def test_snapshot_lands_in_the_given_folder_sorted_by_item(spark, sf001, tmp_path):
    rows = {r.table_name: r for r in Q.export_case_snapshot(spark, sf001, str(tmp_path / "out")).collect()}
    files = glob.glob(str(tmp_path / "out" / "custody_log" / "month=*" / "*.parquet"))
    items = [[r[0] for r in duckdb.sql(f"SELECT evidence_id FROM read_parquet('{f}')").fetchall()] for f in files]
    assert sum(map(len, items)) == rows["custody_log"].rows_source > 0
    assert all(i == sorted(i) for i in items)


def test_refused_clue_changes_are_written(spark, sf001, tmp_path):
    Q.maintain_clues(spark, sf001, str(tmp_path / "out"))
    refused = spark.read.parquet(str(tmp_path / "out" / "refused_changes"))
    assert refused.count() == refused.select("change_id").distinct().count() > 0
