"""First rows of empty tables, line ends in ids, and edits whose parent must survive."""

from builders import feed, table
from casework.functions import all_digits
from casework.operators import edits, quality
from casework.schema import CNIC_PATTERN
from pyspark.sql import functions as F


def _empty_tables(spark):
    return {name: table(spark, name, []) for name in
            ("cases", "evidence", "custody_log", "lab_requests", "suspects", "persons", "investigators",
             "assignments", "clues", "evidence_links", "users")}


def test_first_add_to_an_empty_table_gets_id_1(spark):
    changes = feed(spark, [(1, "cases", "add", None, {"title": "Robbery at Mill Road"}),
                           (2, "cases", "add", None, {"title": "Theft at the station"})])
    got = quality.assign_keys(_empty_tables(spark), changes).orderBy("change_id").collect()
    assert [(r.change_id, r.assigned_id, r.supplied) for r in got] == [(1, 1, False), (2, 2, False)]


def test_a_trailing_newline_is_no_part_of_an_id(spark):
    # Invented numbers.
    df = spark.createDataFrame([("12345-1234567-1",), ("12345-1234567-1\n",), ("123\n",), ("123",)], "x string")
    assert [r[0] for r in df.select(F.col("x").rlike(CNIC_PATTERN)).collect()] == [True, False, False, False]
    assert [r[0] for r in df.select(all_digits(F.col("x"))).collect()] == [False, False, False, True]
