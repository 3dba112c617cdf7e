"""Pulling a table from an operational relational database.

The read is split into ``num_partitions`` parallel range scans over a numeric
key column (Spark's JDBC partitioned read), so no single connection streams
the whole table.  Columns are then conformed to the declared schema: names
are matched case-insensitively, values cast to the declared types (a value
that does not fit becomes NULL and is left for the integrity checks), and
columns the source lacks are added as typed NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework import schema as S


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df`` with their declared types."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in S.SCHEMAS[name].fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def import_jdbc(spark: SparkSession, url: str, source_table: str, name: str,
                partition_column: str, lower_bound: int, upper_bound: int,
                num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``source_table`` over JDBC in parallel key ranges, conformed to table ``name``.

    Bounds only decide how the key range is split; rows outside them are still
    read (by the first and last partitions).
    """
    reader = (spark.read.format("jdbc")
              .option("url", url).option("dbtable", source_table)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
              .option("numPartitions", str(num_partitions))
              .option("preferTimestampNTZ", "true"))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return conform(reader.load(), name)
