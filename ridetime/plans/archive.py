"""An hourly archive of landed snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridetime.functions import parse_instant, poll_count
from ridetime.schemas import LANDED_SNAPSHOT
from ridetime.sources.catalog import create_if_absent, fresh_table, overwrite_partitions
from ridetime.sources.scratch import materialise

ARCHIVE_SCHEMA = T.StructType([*LANDED_SNAPSHOT.fields, T.StructField("dt", T.DateType()), T.StructField("hour", T.IntegerType())])
HOUR = ["dt", "hour"]


def archive_snapshots(landed: DataFrame, table: str) -> DataFrame:
    """Add the landed documents that ``table`` does not hold yet, each to the
    UTC hour of its run, and return the archive.

    Documents keep their path and content unchanged. An hour that gains late
    ones is written anew as a whole, so that it stays in few files; other
    hours are not touched, nor are the landed files. Documents without a
    readable run time share a partition of their own. Raises an error if any
    landed document is missing from the archive afterwards.
    """
    spark = landed.sparkSession
    create_if_absent(spark, table, ARCHIVE_SCHEMA, HOUR, "Landed snapshot documents by UTC date and hour of their run.")
    missing = lambda: landed.join(fresh_table(spark, table).select("file_path"), "file_path", "left_anti")
    run_at = parse_instant("run_at")
    new = materialise(missing().select(*LANDED_SNAPSHOT.fieldNames(), F.to_date(run_at).alias("dt"), F.hour(run_at).alias("hour")))
    hours = new.select(*HOUR).distinct().collect()
    if hours:
        dates = F.col("dt").isin([h["dt"] for h in hours if h["dt"]]) | F.col("dt").isNull()
        touched = F.broadcast(spark.createDataFrame(hours, "d date, h int"))
        same_hour = F.col("dt").eqNullSafe(F.col("d")) & F.col("hour").eqNullSafe(F.col("h"))
        stored = fresh_table(spark, table).where(dates).join(touched, same_hour, "left_semi")
        overwrite_partitions(materialise(stored.unionByName(new)), table)
        lost = missing().count()
        if lost:
            raise RuntimeError(f"{lost} landed documents are missing from {table}")
    return fresh_table(spark, table)


def archived_hours(archive: DataFrame) -> DataFrame:
    """Per archived hour: documents, polls, and its first and last run."""
    run_at = parse_instant("run_at")
    return archive.groupBy(*HOUR).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(poll_count("lines")).cast("bigint").alias("polls"),
        F.min(run_at).alias("first_run_at"),
        F.max(run_at).alias("last_run_at"),
    )
