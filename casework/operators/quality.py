"""Input cleaning and integrity checks, in bulk.

Where a form would refuse one row, these operators check a whole batch (or a
whole stored table) and return the failures as rows, so bad input is set aside
instead of stopping the job.  Checks return one row per broken rule:
``table_name, row_ref, rule, column_name`` (``row_ref`` is the change id of an
incoming row, or the key of a stored one, as text).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions import (all_digits, byte_length, clean_text, has_letter, in_list,
                                is_blank, typed_date)
from casework.operators.scan import change_bucket, number_in_order
from casework.runtime import written

# Fields of each feed target, in after-image order.
FIELDS: dict[str, list[str]] = {t: S.SCHEMAS["change_feed"][v].dataType.fieldNames()
                                for t, v in S.VALUES_OF_TARGET.items()}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def feed_values(changes: DataFrame, target: str, by_row: bool = False) -> DataFrame:
    """Flatten one target's after-image into normalized columns.

    For each field ``f`` the result holds ``f`` (normalized: blank text becomes
    NULL, titles, descriptions, names and national IDs lose surrounding white
    space, dates are parsed), ``f__sup`` (the field was supplied, i.e. not
    NULL in the after-image) and, for typed dates, ``f__bad`` (non-blank text
    that did not parse).  ``f__blank`` marks supplied blank text.

    Rows are filtered to the target first and then de-duplicated by change id
    (redelivered copies are identical), so the filter reaches the scan.  With
    ``by_row``, the changes of a row are brought together on the way, so what is
    done next by ``row_id`` needn't move them again.
    """
    struct = S.VALUES_OF_TARGET[target]
    cols = [F.col("change_id"), F.col("changed_at"), F.col("actor"), F.col("op"),
            F.col("target"), F.col("row_id")]
    dtype = S.SCHEMAS["change_feed"][struct].dataType
    for field in dtype.fields:
        f = field.name
        raw = F.col(f"{struct}.{f}")
        sup = raw.isNotNull()
        if f in S.DATE_FIELDS.get(target, []):
            value, bad = typed_date(raw)
            cols += [value.alias(f), bad.alias(f"{f}__bad"),
                     (sup & is_blank(raw)).alias(f"{f}__blank")]
        elif isinstance(field.dataType, type(S.S)):
            cols += [clean_text(raw, f in S.STRIPPED_FIELDS).alias(f),
                     (sup & is_blank(raw)).alias(f"{f}__blank")]
        else:
            cols += [raw.alias(f), F.lit(False).alias(f"{f}__blank")]
        cols.append(sup.alias(f"{f}__sup"))
    rows = changes.where(F.col("target") == target)
    rows = rows.repartition("row_id").dropDuplicates(["row_id", "change_id"]) if by_row else rows.dropDuplicates(["change_id"])
    return rows.select(*cols)


def _name_list(flags: dict[str, Column]) -> Column:
    """Sorted names of the fields whose flag is true (empty array when none)."""
    return F.array_sort(F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in flags.items()])))


def normalize_input(changes: DataFrame) -> DataFrame:
    """Cleaned case after-images with the blank and unparseable fields named."""
    v = feed_values(changes.where(F.col("case_values").isNotNull()), "cases")
    fields = FIELDS["cases"]
    blank = _name_list({f: F.col(f"{f}__blank") for f in fields})
    bad = _name_list({f: F.col(f"{f}__bad") for f in S.DATE_FIELDS["cases"]})
    return v.select("change_id", *fields, blank.alias("blank_fields"), bad.alias("bad_fields"))


def date_violations(values: DataFrame, target: str) -> DataFrame:
    """One row per supplied date that did not parse (rule ``bad_date``)."""
    frames = [values.where(F.col(f"{f}__bad")).select(
        F.lit(target).alias("table_name"), F.col("change_id").cast("string").alias("row_ref"),
        F.lit("bad_date").alias("rule"), F.lit(f).alias("column_name"))
        for f in S.DATE_FIELDS.get(target, [])]
    return _union_all(frames) if frames else None


def _explode_rules(df: DataFrame, keep: list[str], rules: dict[str, Column]) -> DataFrame:
    """One row per (row, broken rule); ``rules`` maps a rule name to a 'broken' flag."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n))
                                      for n, c in rules.items()]))
    return df.select(*keep, F.explode(names).alias("rule"))


def validate_intake(changes: DataFrame) -> DataFrame:
    """Form rules on case and suspect submissions (adds: all rules; edits: supplied fields)."""
    out = []
    for target in ("cases", "suspects"):
        v = feed_values(changes.where(F.col("op").isin("add", "edit")), target)
        is_add = F.col("op") == "add"

        def applies(f: str) -> Column:
            return is_add | F.col(f"{f}__sup")

        if target == "cases":
            rules = {
                "title_missing": applies("title") & F.col("title").isNull(),
                "title_digits": applies("title") & all_digits(F.col("title")),
                "date_opened_missing": applies("date_opened") & F.col("date_opened").isNull(),
            }
        else:
            cnic_ok = F.col("cnic").rlike(S.CNIC_PATTERN)
            rules = {
                "name_missing": applies("full_name") & F.col("full_name").isNull(),
                "name_no_letter": applies("full_name") & F.col("full_name").isNotNull()
                & ~has_letter(F.col("full_name")),
                "cnic_missing": applies("cnic") & F.col("cnic").isNull(),
                "cnic_pattern": applies("cnic") & F.col("cnic").isNotNull() & ~cnic_ok,
            }
        out.append(_explode_rules(v, ["change_id", "target"], rules))
    return _union_all(out)


def with_defaults(values: DataFrame, target: str) -> DataFrame:
    """Fill the fields an add did not supply with their defaults.

    A supplied blank stays NULL; only an omitted field takes the default.
    """
    out = values
    for f, text in S.TEXT_DEFAULTS.get(target, {}).items():
        if f in values.columns:
            out = out.withColumn(f, F.when(F.col(f"{f}__sup"), F.col(f)).otherwise(F.lit(text)))
    for f in S.TIME_DEFAULTS.get(target, []):
        out = out.withColumn(f, F.when(F.col(f"{f}__sup"), F.col(f)).otherwise(F.col("changed_at")))
    if target == "lab_requests":
        out = out.withColumn("revision_number", F.lit(1))
    return out


def apply_defaults(changes: DataFrame) -> DataFrame:
    """The defaults new rows receive, one row per defaulted field."""
    adds = changes.where(F.col("op") == "add")
    frames = []
    for target in S.VALUES_OF_TARGET:
        v = feed_values(adds, target)
        for f, text in S.TEXT_DEFAULTS.get(target, {}).items():
            supplied = F.col(f"{f}__sup") if f in FIELDS[target] else F.lit(False)
            frames.append(v.where(~supplied).select(
                "change_id", "target", F.lit(f).alias("field"), F.lit(text).alias("text_value"),
                F.lit(None).cast("timestamp_ntz").alias("time_value")))
        for f in S.TIME_DEFAULTS.get(target, []):
            frames.append(v.where(~F.col(f"{f}__sup")).select(
                "change_id", "target", F.lit(f).alias("field"),
                F.lit(None).cast("string").alias("text_value"),
                F.col("changed_at").alias("time_value")))
    return _union_all(frames)


# Required fields and byte limits of new rows, per feed target.
FEED_REQUIRED = {
    "cases": ["title", "date_opened"],
    "evidence": ["case_id", "type"],
    "custody_log": ["evidence_id", "transferred_to_id", "transfer_timestamp"],
    "lab_requests": ["evidence_id", "requested_by", "analysis_type"],
    "suspects": ["full_name", "cnic"],
}
FEED_LIMITS = {
    "cases": {"title": 200, "current_status": 30},
    "evidence": {"type": 50, "description": 500, "collected_by": 100, "status": 30},
    "custody_log": {"access_type": 30, "reason": 500, "is_locked": 1},
    "lab_requests": {"requested_by": 100, "analysis_type": 100, "status": 30},
    "suspects": {"full_name": 100, "cnic": 15, "contact_number": 20, "address": 255,
                 "status": 30},
}
# Enumerated fields of each feed target.
FEED_ENUMS = {
    "cases": {"current_status": S.CASE_STATUSES},
    "evidence": {"status": S.EVIDENCE_STATUSES},
    "custody_log": {"access_type": S.ACCESS_TYPES, "is_locked": S.LOCK_FLAGS},
    "suspects": {"threat_level": S.THREAT_LEVELS, "status": S.SUSPECT_STATUSES},
    "lab_requests": {"status": S.LAB_STATUSES},
}


def _rule_rows(df: DataFrame, table: str, ref: Column, checks: list[tuple[str, str, Column]],
               extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows ``table_name, row_ref, rule, column_name`` for each (rule, column, broken) check."""
    if not checks:
        return None
    arr = F.array(*[F.when(F.coalesce(broken, F.lit(False)),
                           F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                    for rule, col, broken in checks])
    extra = extra or {}
    return (df.select(*[v.alias(k) for k, v in extra.items()],
                      F.lit(table).alias("table_name"), ref.cast("string").alias("row_ref"),
                      F.explode(F.array_compact(arr)).alias("_v"))
            .select(*extra.keys(), "table_name", "row_ref", "_v.rule", "_v.column_name"))


def check_columns(changes: DataFrame) -> DataFrame:
    """New rows with missing required fields or text over its byte limit."""
    adds = changes.where(F.col("op") == "add")
    frames = []
    for target in S.VALUES_OF_TARGET:
        v = with_defaults(feed_values(adds, target), target)
        checks = [("required", f, F.col(f).isNull()) for f in FEED_REQUIRED[target]]
        checks += [("length", f, byte_length(F.col(f)) > n) for f, n in FEED_LIMITS[target].items()]
        frames.append(_rule_rows(v, target, F.col("change_id"), checks))
    return _union_all(frames)


def check_domains(changes: DataFrame) -> DataFrame:
    """Submitted values outside their allowed lists, and malformed national IDs."""
    ch = changes.where(F.col("op").isin("add", "edit"))
    frames = []
    for target in S.VALUES_OF_TARGET:
        v = feed_values(ch, target)
        checks = [("enum", f, ~in_list(F.col(f), allowed))
                  for f, allowed in FEED_ENUMS[target].items()]
        if target == "suspects":
            checks.append(("pattern", "cnic", F.col("cnic").isNotNull()
                           & ~F.col("cnic").rlike(S.CNIC_PATTERN)))
        frames.append(_rule_rows(v, target, F.col("change_id"), checks))
    return _union_all(frames)


def stored_row_rules(cases: DataFrame, evidence_links: DataFrame) -> DataFrame:
    """Stored cases closed before opening and exonerated links lacking reason or date.

    Returns ``table_name, row_ref, rule, column_name`` with one row per missing
    column for links.
    """
    c = _rule_rows(cases, "cases", F.col("case_id"),
                   [("closed_before_opened", "date_closed",
                     F.col("date_closed") < F.col("date_opened"))])
    exo = F.col("link_status") == "EXONERATED"
    ref = F.concat_ws(",", F.col("evidence_id").cast("string"), F.col("suspect_id").cast("string"))
    lk = _rule_rows(evidence_links, "evidence_links", ref,
                    [("exoneration_incomplete", "exoneration_reason",
                      exo & F.col("exoneration_reason").isNull()),
                     ("exoneration_incomplete", "exoneration_date",
                      exo & F.col("exoneration_date").isNull())])
    return c.unionByName(lk)


def check_row_rules(cases: DataFrame, evidence_links: DataFrame, changes: DataFrame) -> DataFrame:
    """Cases closing before opening and incomplete exonerations, stored or submitted."""
    stored = (stored_row_rules(cases, evidence_links)
              .select(F.lit("stored").alias("source"), "table_name", "row_ref", "rule")
              .distinct())
    v = feed_values(changes.where(F.col("op").isin("add", "edit")), "cases")
    fed = v.where(F.col("date_closed") < F.col("date_opened")).select(
        F.lit("feed").alias("source"), F.lit("cases").alias("table_name"),
        F.col("change_id").cast("string").alias("row_ref"),
        F.lit("closed_before_opened").alias("rule"))
    return stored.unionByName(fed)


def _key_ref(df: DataFrame, table: str) -> Column:
    cols = S.PRIMARY_KEYS[table]
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def repeated_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """The values of ``cols`` that more than one row holds, as a written table.

    Its size is known and small unless much is broken, so a join with it
    broadcasts it and leaves the rows of ``df`` where they are.
    """
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return written(df.where(present).groupBy(*cols).count().where("count > 1").select(*cols), "repeated-values")


def missing_parents(df: DataFrame, col: str, parent_keys: DataFrame) -> DataFrame:
    """The references in ``col`` that ``parent_keys`` (one column) lacks, as a written table.

    References are made distinct before they are matched, so a parent that a
    large share of the rows names costs no more than any other.
    """
    named = df.where(F.col(col).isNotNull()).select(col).distinct()
    return written(named.join(parent_keys.toDF(col), col, "left_anti"), "missing-parents")


def stored_unique_violations(t: dict[str, DataFrame]) -> DataFrame:
    """Stored rows whose key or unique value another row of the table also holds.

    Every holder is listed.  Repeated values are found by a grouped count on
    the value, then the holders are picked by a semi join.
    """
    frames = []
    for table, df in t.items():
        groups = [(S.PRIMARY_KEYS[table], ",".join(S.PRIMARY_KEYS[table]))]
        groups += [([c], c) for c in S.UNIQUE_COLUMNS.get(table, [])]
        for cols, name in groups:
            holders = df.join(repeated_values(df, cols), cols, "left_semi")
            frames.append(holders.select(F.lit(table).alias("table_name"),
                                         _key_ref(holders, table).alias("row_ref"),
                                         F.lit(name).alias("column_name")))
    return _union_all(frames)


STORED_KEY = {"cases": "case_id", "evidence": "evidence_id", "custody_log": "transfer_id",
              "lab_requests": "request_id", "suspects": "suspect_id"}


def check_unique(t: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Keys and unique values repeated among stored rows or claimed again by new rows."""
    stored = stored_unique_violations(t).select(F.lit("stored").alias("source"), "*")
    adds = changes.where(F.col("op") == "add")
    with_id = (adds.where(F.col("row_id").isNotNull()).dropDuplicates(["change_id"])
               .select("change_id", "target", "row_id"))
    first = Window.partitionBy("target", "row_id").orderBy("change_id")
    claimed = with_id.withColumn("_rn", F.row_number().over(first))
    taken = _union_all([t[table].select(F.lit(table).alias("target"),
                                        F.col(key).alias("row_id")).distinct()
                        for table, key in STORED_KEY.items()])
    dup_id = (claimed.join(taken.withColumn("_stored", F.lit(True)), ["target", "row_id"], "left")
              .where(F.col("_stored").isNotNull() | (F.col("_rn") > 1))
              .select(F.lit("feed").alias("source"), F.col("target").alias("table_name"),
                      F.col("change_id").cast("string").alias("row_ref"),
                      F.lit("row_id").alias("column_name")))
    sv = feed_values(adds, "suspects").where(F.col("cnic").isNotNull()).select("change_id", "cnic")
    first_cnic = Window.partitionBy("cnic").orderBy("change_id")
    stored_cnic = t["persons"].select("cnic").where(F.col("cnic").isNotNull()).distinct() \
        .withColumn("_stored", F.lit(True))
    dup_cnic = (sv.withColumn("_rn", F.row_number().over(first_cnic))
                .join(stored_cnic, "cnic", "left")
                .where(F.col("_stored").isNotNull() | (F.col("_rn") > 1))
                .select(F.lit("feed").alias("source"), F.lit("suspects").alias("table_name"),
                        F.col("change_id").cast("string").alias("row_ref"),
                        F.lit("cnic").alias("column_name")))
    return stored.unionByName(dup_id).unionByName(dup_cnic)


def stored_orphans(t: dict[str, DataFrame], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Stored rows whose non-null reference has no parent row.

    ``parents`` optionally replaces the parent tables (e.g. by their accepted
    rows).
    """
    parents = parents or t
    frames = []
    for child, col, parent, pcol in S.FOREIGN_KEYS:
        if child not in t or parent not in parents:
            continue
        orphans = t[child].join(missing_parents(t[child], col, parents[parent].select(pcol)), col, "left_semi")
        frames.append(orphans.select(F.lit(child).alias("table_name"),
                                     _key_ref(orphans, child).alias("row_ref"),
                                     F.lit(col).alias("column_name")))
    return _union_all(frames)


# References that new rows of the feed make to stored parents.
FEED_REFERENCES = [
    ("evidence", "case_id", "cases", "case_id"),
    ("custody_log", "evidence_id", "evidence", "evidence_id"),
    ("custody_log", "transferred_from_id", "persons", "person_id"),
    ("custody_log", "transferred_to_id", "persons", "person_id"),
    ("lab_requests", "evidence_id", "evidence", "evidence_id"),
]


def check_foreign_keys(t: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Stored and submitted rows whose references point to no existing parent."""
    stored = stored_orphans(t).select(F.lit("stored").alias("source"), "*")
    adds = changes.where(F.col("op") == "add")
    frames = [stored]
    for target, col, parent, pcol in FEED_REFERENCES:
        v = feed_values(adds, target)
        orphans = v.join(missing_parents(v, col, t[parent].select(pcol)), col, "left_semi")
        frames.append(orphans.select(F.lit("feed").alias("source"), F.lit(target).alias("table_name"),
                                     F.col("change_id").cast("string").alias("row_ref"),
                                     F.lit(col).alias("column_name")))
    return _union_all(frames)


def high_water(t: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Per target that is stored or added to: the largest stored or supplied id, 0 if there is none."""
    stored = _union_all([t[table].select(F.lit(table).alias("target"), F.col(key).alias("_id"))
                         for table, key in STORED_KEY.items()])
    supplied = (changes.where(F.col("op") == "add")
                .where(F.col("target").isin(list(STORED_KEY)))
                .select("target", F.col("row_id").alias("_id")))
    return (stored.unionByName(supplied).groupBy("target")
            .agg(F.coalesce(F.max("_id"), F.lit(0)).alias("high")))


def assign_keys(t: dict[str, DataFrame], changes: DataFrame) -> DataFrame:
    """Consecutive new ids per target in change order for adds without an id.

    Supplied ids are kept.  New ids start above the target's largest stored or
    supplied id; numbering is bucketed by change id so it runs in parallel.
    """
    adds = (changes.where((F.col("op") == "add") & F.col("target").isin(list(STORED_KEY)))
            .dropDuplicates(["change_id"]).select("change_id", "target", "row_id"))
    hw = high_water(t, changes)
    new = number_in_order(adds.where(F.col("row_id").isNull()).join(hw, "target"),
                          ["change_id"], change_bucket(), by=["target"],
                          start=F.col("high") + 1, out="assigned_id")
    kept = adds.where(F.col("row_id").isNotNull()).select(
        "change_id", "target", F.col("row_id").alias("assigned_id"), F.lit(True).alias("supplied"))
    return new.select("change_id", "target", "assigned_id",
                      F.lit(False).alias("supplied")).unionByName(kept)
