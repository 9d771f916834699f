"""Tables stored as ``<folder>/<name>.parquet``.

The jobs take the folder as an argument; columns are pruned and filters pushed
into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.config import SNAPSHOT_SUFFIX


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(table_path(folder, name))


def landed_only(snapshots: DataFrame) -> DataFrame:
    """Rows of real snapshot files: paths ending in '.json.gz'. Strays such
    as half-copied '.tmp' files are not snapshots."""
    return snapshots.where(F.col("file_path").endswith(SNAPSHOT_SUFFIX))


def landed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Landed snapshot files of the folder's ``snapshots`` table."""
    return landed_only(read_table(spark, folder, "snapshots"))
