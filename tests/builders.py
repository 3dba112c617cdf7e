"""Small hand-built tables and change feeds for edge-case tests.

All names, ids and text here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from casework import schema as S

T0 = dt.datetime(2026, 11, 2, 9, 0, 0)


def table(spark, name, rows):
    """A table with its declared schema from dicts (missing columns are NULL)."""
    fields = S.SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], S.SCHEMAS[name])


def feed(spark, changes):
    """A change feed from (change_id, target, op, row_id, values-dict[, actor[, changed_at]])."""
    rows = []
    struct_of = S.VALUES_OF_TARGET
    for c in changes:
        change_id, target, op, row_id, values = c[:5]
        actor = c[5] if len(c) > 5 else "admin.user"
        at = c[6] if len(c) > 6 else T0 + dt.timedelta(minutes=change_id)
        row = {"change_id": change_id, "changed_at": at, "actor": actor, "op": op,
               "target": target, "row_id": row_id}
        if values is not None and target in struct_of:
            sname = struct_of[target]
            sfields = S.SCHEMAS["change_feed"][sname].dataType.fieldNames()
            row[sname] = tuple(values.get(f) for f in sfields)
        rows.append(row)
    return table(spark, "change_feed", rows)


def cases(spark, rows):
    return table(spark, "cases", rows)


def one_case(spark, status="OPEN", title="Robbery at Mill Road"):
    return cases(spark, [{"case_id": 1, "title": title, "date_opened": dt.datetime(2025, 1, 10),
                          "current_status": status}])
