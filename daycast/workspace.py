"""Where jobs keep the tables, checkpoints and models they write.

All writes go under the shared folder that the cluster names in
``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), since every
executor must see what a job wrote, and a lost executor must not take it along. Only a
single-machine session that names none gets a new folder under ``/tmp``.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder for job output, as the session names it."""
    # The configured folder itself: below it, Spark makes a folder per application, where
    # another application would not find a saved model.
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and _is_local(spark):
        # A single-machine session has no shared storage to name; a fresh
        # folder on this machine is what every task sees.
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) before running a job that writes."
        )
    return root.rstrip("/")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{storage_root(spark)}/daycast/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder for ``job`` that stays the same for the same input ``source``.

    Used for artefacts that a later job reads back, such as a saved model.
    """
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{storage_root(spark)}/daycast/{job}/{tag}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a scan of what was written.

    Used where a costly intermediate result feeds several branches of a plan:
    the branches then scan compact Parquet instead of recomputing it, and the
    lineage stops at the written table, so a lost executor does not send the
    job back to the raw input.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
