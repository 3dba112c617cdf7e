"""Loading the stored tables under their declared rules, and auditing them.

:func:`load_case_tables` reads each table with its explicit schema, checks
every rule, writes the rows that pass and quarantines the rest with the
broken rules — parents first, so a child whose parent row was quarantined is
quarantined too.  Each loaded table is written and read back before its
children are checked, which also cuts the plan's lineage.

:func:`integrity_audit` applies the same rules to the stored tables, each rule
on its own (no cascading), and counts the breaking rows per table and rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S
from casework.functions import byte_length, in_list
from casework.operators.quality import missing_parents, repeated_values
from casework.sources.tables import read_table


def column_rules(name: str) -> list[tuple[str, str, Column]]:
    """(rule, column, broken) for the rules that look at one row alone."""
    rules = [("required", c, F.col(c).isNull()) for c in S.REQUIRED.get(name, [])]
    rules += [("length", c, byte_length(F.col(c)) > n)
              for c, n in S.BYTE_LIMITS.get(name, {}).items()]
    rules += [("enum", c, ~in_list(F.col(c), allowed))
              for c, allowed in S.ENUMS.get(name, {}).items()]
    if name == "persons":
        rules.append(("pattern", "cnic", F.col("cnic").isNotNull()
                      & ~F.col("cnic").rlike(S.CNIC_PATTERN)))
    if name == "cases":
        rules.append(("row_rule", "date_closed", F.col("date_closed") < F.col("date_opened")))
    if name == "evidence_links":
        exo = F.col("link_status") == "EXONERATED"
        rules.append(("row_rule", "exoneration_reason", exo & F.col("exoneration_reason").isNull()))
        rules.append(("row_rule", "exoneration_date", exo & F.col("exoneration_date").isNull()))
    return rules


def unique_groups(name: str) -> list[list[str]]:
    return [S.PRIMARY_KEYS[name]] + [[c] for c in S.UNIQUE_COLUMNS.get(name, [])]


def _flag(df: DataFrame, broken: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: the row's values of all columns of ``broken`` stand in it."""
    return (df.join(broken.withColumn(flag, F.lit(True)), broken.columns, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def violations(name: str, df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``_broken``: array of (rule, column) structs for every broken rule.

    ``parents`` maps a parent table name to the DataFrame of its valid keys.
    """
    checks: list[tuple[str, str, Column]] = list(column_rules(name))
    d = df
    for i, cols in enumerate(unique_groups(name)):
        flag = f"_u{i}"
        d = _flag(d, repeated_values(df, cols), flag)
        checks.append(("unique", ",".join(cols), F.col(flag)))
    for j, (child, col, parent, pcol) in enumerate(S.FOREIGN_KEYS):
        if child != name or parent not in parents:
            continue
        flag = f"_f{j}"
        d = _flag(d, missing_parents(df, col, parents[parent].select(pcol)), flag)
        checks.append(("foreign_key", col, F.col(flag)))
    broken = F.array_compact(F.array(*[
        F.when(F.coalesce(b, F.lit(False)),
               F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name")))
        for r, c, b in checks]))
    helper = [c for c in d.columns if c.startswith("_u") or c.startswith("_f")]
    return d.withColumn("_broken", broken).drop(*helper).select(*df.columns, "_broken")


def _row_ref(name: str) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in S.PRIMARY_KEYS[name]])


def integrity_audit(t: dict[str, DataFrame]) -> DataFrame:
    """Per table and rule: distinct breaking rows and breaking (row, column) pairs."""
    frames = []
    for name in S.STORED_TABLES:
        if name not in t:
            continue
        df = t[name]
        row = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
        v = violations(name, df, {p: t[p] for p in t})
        frames.append(v.select(F.lit(name).alias("table_name"), row.alias("_row"),
                               F.explode("_broken").alias("_b"))
                      .select("table_name", "_row", "_b.rule", "_b.column_name"))
    allv = reduce(lambda a, b: a.unionByName(b), frames)
    pairs = allv.distinct()
    per_row = pairs.select("table_name", "rule", "_row").distinct() \
        .groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_rows"))
    per_pair = pairs.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("n_violations"))
    return per_row.join(per_pair, ["table_name", "rule"])


def load_case_tables(spark: SparkSession, source_root: str, out_root: str) -> DataFrame:
    """Load the eleven stored tables parents first; write accepted and quarantined rows.

    Accepted rows go to ``<out_root>/tables/<table>``; quarantined rows, with
    their key and broken rules, to ``<out_root>/quarantine`` (partitioned by
    table).  Returns one row per table with rows read, loaded and quarantined,
    counted from what was written.
    """
    loaded: dict[str, DataFrame] = {}
    counts = []
    for name in S.STORED_TABLES:
        df = read_table(spark, source_root, name)
        v = violations(name, df, loaded)
        good_path = f"{out_root}/tables/{name}"
        bad_path = f"{out_root}/quarantine/table_name={name}"
        (v.where(F.size("_broken") == 0).drop("_broken")
         .write.mode("errorifexists").parquet(good_path))
        (v.where(F.size("_broken") > 0)
         .select(_row_ref(name).alias("row_ref"), F.col("_broken").alias("broken"))
         .write.mode("errorifexists").parquet(bad_path))
        loaded[name] = spark.read.schema(S.SCHEMAS[name]).parquet(good_path)
        quarantined = spark.read.parquet(bad_path)
        counts.append((name, df.count(), loaded[name].count(), quarantined.count()))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")
