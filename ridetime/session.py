"""Session-level settings the jobs rely on."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC.

    Snapshot times without an offset are UTC, and hour and date truncation
    are defined on the UTC clock, so every job runs in a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints, staged data and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the cluster names one. Otherwise it
    falls back to a folder inside the session's warehouse. On a cluster that
    must be shared storage; a machine-local warehouse is refused. The folder
    is also registered for ``DataFrame.checkpoint``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = posixpath.join(warehouse.rstrip("/"), "_ridetime_checkpoints")
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def state_folder(spark: SparkSession, job: str, source: str, database: str | None = None) -> str:
    """Stable folder of one job's progress and outputs for one input.

    Keyed by the input's path and, for jobs that keep tables, by the
    location of their database: progress recorded in a checkpoint is only
    valid together with the tables it was written to, so a new warehouse
    (with empty tables) starts from the beginning while reruns against the
    same tables resume.
    """
    key = source
    if database is not None:
        key += "|" + spark.catalog.getDatabase(database).locationUri
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return posixpath.join(checkpoint_root(spark), job, digest)
