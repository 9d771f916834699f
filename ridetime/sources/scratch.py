"""Intermediate results in shared storage."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from ridetime.session import checkpoint_root


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it from there.

    This cuts the lineage, survives lost executors, lets several later steps
    share one computation, and gives the planner the table's true size. The
    folder is removed when the application ends.
    """
    spark = df.sparkSession
    folder = posixpath.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
