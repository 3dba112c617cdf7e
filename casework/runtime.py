"""Where jobs keep intermediate and written tables.

Lineage is cut with ``DataFrame.checkpoint()`` into the shared folder that the
cluster names in ``spark.checkpoint.dir``; written tables of a run go below the
same root.  Only a local-mode session with no such setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="casework-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for the tables of one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/casework-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (it survives executor loss) and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table below the checkpoint root and read back.

    Loops hand their state on this way: a checkpoint keeps the estimated size of
    its plan, which joins multiply from round to round until planning fails; a
    written table has the size of its files.
    """
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """The results of steps that need nothing from one another, run at the same time.

    A single step's jobs are often too small to keep a cluster busy.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]
