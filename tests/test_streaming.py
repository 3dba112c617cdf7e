"""The change stream equals the batch jobs, however the feed arrives.

The test lays the stored feed out as three files written one after another
(the order a file source reads them in), runs the stream over the first file,
stops, delivers the rest with the first file sent again, and resumes.
"""

import re
import time

import pytest
from pyspark.sql import functions as F

import builders
from casework.operators import quality
from casework.runtime import fresh_dir
from casework.sources import read_table
from compare import diff


def _deliver(parts, inbox, start):
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{inbox}/{start + i:03d}")
        time.sleep(0.05)


def test_unparseable_dates_are_recorded_as_violations(spark, sf001):
    values = quality.feed_values(read_table(spark, sf001, "change_feed"), "cases")
    got = {r.row_ref for r in quality.date_violations(values, "cases").collect()}
    want = {str(r.change_id) for r in quality.normalize_input(read_table(spark, sf001, "change_feed"))
            .where(F.size("bad_fields") > 0).collect()}
    assert got == want and got


def _custody_tables(spark):
    rows = {"cases": [{"case_id": 1}], "evidence": [{"evidence_id": 1, "case_id": 1}], "persons": [{"person_id": 1}],
            "custody_log": [{"transfer_id": 100, "evidence_id": 1, "transferred_to_id": 1}],
            "lab_requests": [], "suspects": []}
    return {name: builders.table(spark, name, r) for name, r in rows.items()}
