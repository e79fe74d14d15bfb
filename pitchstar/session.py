"""Where jobs keep intermediate and written tables.

Every job that writes tables or cuts lineage uses the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster). Only a
local-mode session without that setting gets a fresh private folder, so that
tests and single-machine runs need no setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only in local mode when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pitchstar jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitchstar-ckpt-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for the tables of one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def stored(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path`` as Parquet and read again.

    This cuts the lineage. It also lets Spark split a common key when keys are
    joined with their own counts: counts that come straight from the grouping
    bind all rows of a key to the task that counted them.
    """
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)
