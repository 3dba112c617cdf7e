"""Typed scans: every table is read with its declared schema, never inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.schema import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table stored as ``<root>/<name>.parquet`` with its declared schema.

    Column pruning and filters reach the Parquet reader, so callers select only
    what they use.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    """Lazy typed scans of several tables, keyed by table name."""
    return {n: read_table(spark, root, n) for n in names}
