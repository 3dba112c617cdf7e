"""Writing table snapshots and checking them by reading them back.

Tables are written as Parquet to a new folder, never over a path being read.
Large logs are partitioned by month so time-bounded reads prune whole
folders, and rows are sorted within files by their parent key so Parquet
min/max statistics let point reads skip row groups.  A read-back is checked
against the source with a count and an order-independent content checksum
(the sum of a 64-bit row hash), so no data is ever collected to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S

# Tables written partitioned by month of a time column.
MONTH_PARTITIONED = {"custody_log": "transfer_timestamp"}
# Column each table is sorted by within its files.
SORT_WITHIN = {"evidence": "case_id", "clues": "case_id", "assignments": "case_id",
               "custody_log": "evidence_id", "lab_requests": "evidence_id",
               "evidence_links": "evidence_id"}
PARTITION_COLUMN = "month"
# The most files that one month is spread over.
FILES_PER_MONTH = 16


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Write one table to ``path``; fails if the path exists."""
    order = [SORT_WITHIN[name]] if name in SORT_WITHIN else []
    if name in MONTH_PARTITIONED:
        w = df.withColumn(PARTITION_COLUMN, F.date_format(MONTH_PARTITIONED[name], "yyyy-MM"))
        part = F.pmod(F.xxhash64(*order), F.lit(FILES_PER_MONTH))
        # The month comes first in the order, or the writer would sort anew and lose the rest.
        w = w.repartition(F.col(PARTITION_COLUMN), part).sortWithinPartitions(PARTITION_COLUMN, *order)
        w.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)
    else:
        w = df.sortWithinPartitions(*order) if order else df
        w.write.mode("errorifexists").parquet(path)


def read_written(spark: SparkSession, path: str, name: str, schema=None) -> DataFrame:
    """Read a table written by :func:`write_table` with its original columns and types."""
    schema = schema or S.SCHEMAS[name]
    if name in MONTH_PARTITIONED:
        df = spark.read.parquet(path)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def content_summary(df: DataFrame) -> DataFrame:
    """One row: row count and an order-independent checksum of all values."""
    h = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(len(df.columns)))
    return df.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("checksum"))


def export_tables(spark: SparkSession, t: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write every table below ``out_root``, read each back and check it is unchanged.

    Returns ``table_name, rows_written, rows_source``; raises if a read-back
    differs from its source in types, row count or content.
    """
    results = []
    for name, df in t.items():
        path = f"{out_root}/{name}"
        write_table(df, path, name)
        back = read_written(spark, path, name, df.schema)
        written = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        if any(written.get(f.name) != f.dataType for f in df.schema.fields):
            raise ValueError(f"{name}: read-back types differ")
        src = content_summary(df).first()
        got = content_summary(back).first()
        if (src.n, src.checksum) != (got.n, got.checksum):
            raise ValueError(f"{name}: read-back content differs")
        results.append((name, got.n, src.n))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, rows_source bigint")
