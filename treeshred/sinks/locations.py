"""Where jobs write their outputs and intermediate tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Temporary folders of sessions that run in a single process, by application id.
_OWN_FOLDERS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data.

    Taken from the session's `spark.checkpoint.dir` (or the checkpoint folder set on the
    SparkContext). Only a session that runs in a single process may go without: it gets a
    new temporary folder. On a cluster, executors could not see one.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        if context.applicationId not in _OWN_FOLDERS:
            _OWN_FOLDERS[context.applicationId] = tempfile.mkdtemp(prefix="treeshred-")
        root = _OWN_FOLDERS[context.applicationId]
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/treeshred/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to a fresh shared folder and read back.

    Later steps then start from files that outlive any executor, and work that
    feeds several of them is done once.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
