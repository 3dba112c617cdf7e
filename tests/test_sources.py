"""Conforming imported tables to the declared schema."""

import datetime as dt
from decimal import Decimal

from casework import schema as S
from casework.sources.jdbc import conform


def test_conform_matches_names_casts_types_and_adds_missing_columns(spark):
    # shaped like a relational database's export: upper-case names, wide decimals
    src = spark.createDataFrame(
        [(Decimal("7"), "Theft", dt.datetime(2025, 1, 2, 3, 4, 5), "OPEN", "extra"),
         (Decimal("99999999999999999999"), "Big", None, None, "x")],
        "CASE_ID decimal(38,0), TITLE string, DATE_OPENED timestamp_ntz, CURRENT_STATUS string, "
        "NOT_DECLARED string")
    out = conform(src, "cases")
    assert out.schema == S.SCHEMAS["cases"]
    rows = sorted(out.collect(), key=lambda r: r.title)
    assert rows[0].case_id is None and rows[0].title == "Big"
    assert rows[1].case_id == 7 and rows[1].date_opened == dt.datetime(2025, 1, 2, 3, 4, 5)
    assert rows[1].description is None and rows[1].date_closed is None
