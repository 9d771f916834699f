"""Named Parquet tables in the session catalog.

Each table lives inside its database's folder. A full rebuild is written beside
the current version and takes its place when it is complete, so a rebuild that
fails or is stopped leaves the old rows readable. Two folders take turns: a
rebuild overwrites the version before the current one.

A table whose files outlive the catalog entry (an in-memory catalog is rebuilt
with every session) is registered again over its existing files rather than
failing, so incremental state (bronze, stream-maintained layers) survives
across sessions together with its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_check(database)}")


def qualified(database: str, table: str) -> str:
    return _check(f"{database}.{table}")


def table_location(spark: SparkSession, name: str) -> str:
    database, table = _check(name).split(".") if "." in name else (spark.catalog.currentDatabase(), name)
    root = spark.catalog.getDatabase(database).locationUri
    return posixpath.join(root.rstrip("/"), table)


def path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


def _versions(spark: SparkSession, name: str) -> tuple[str, str]:
    """The two folders that hold the table's versions in turn."""
    location = table_location(spark, name)
    return location, location + ".other"


def _completed_at(spark: SparkSession, folder: str) -> int:
    """When a version was complete (milliseconds); -1 for an unfinished one."""
    sc = spark.sparkContext
    marker = sc._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    fs = marker.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else -1


def current_location(spark: SparkSession, name: str) -> str:
    """Folder of the table's current version: the catalog's, or the one that
    was completed last when the catalog no longer knows the table."""
    if table_exists(spark, name):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
        return described["data_type"]
    return max(_versions(spark, name), key=lambda folder: _completed_at(spark, folder))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_check(name))


def _grouped(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Bring the rows of each table partition together before a write, so that
    it gets few files. Spark splits large partitions over several tasks."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df


def replace_table(df: DataFrame, name: str, comment: str, partition_by: list[str] | None = None) -> DataFrame:
    """Rebuild table ``name`` in full from ``df`` and set its comment.

    The new version is written and registered under a name of its own; then it
    takes the table's name. ``df`` may read the table that it replaces.
    """
    spark = df.sparkSession
    first, second = _versions(spark, _check(name))
    in_use = current_location(spark, name).rstrip("/")
    target = first if in_use.endswith(second.rsplit("/", 1)[-1]) or not path_exists(spark, in_use) else second
    new = f"{name}__new"
    spark.sql(f"DROP TABLE IF EXISTS {_check(new)}")
    writer = _grouped(df, partition_by).write.mode("overwrite").format("parquet").option("path", target)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(new)
    set_comment(spark, new, comment)
    # Both steps change the catalog only: the files stay where they are.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return fresh_table(spark, name)


def set_comment(spark: SparkSession, name: str, comment: str) -> None:
    escaped = comment.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {_check(name)} IS '{escaped}'")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a stored layer by name."""
    return spark.table(_check(name))


def create_if_absent(spark: SparkSession, name: str, schema, partition_by: list[str], comment: str) -> None:
    """Make sure table ``name`` exists: register it over files left at its
    location, or create it empty."""
    if table_exists(spark, name):
        return
    location = current_location(spark, name)
    if path_exists(spark, location):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(
            f"CREATE TABLE {name} ({cols}) USING parquet"
            + (f" PARTITIONED BY ({parts})" if partition_by else "")
            + f" LOCATION '{location}'"
        )
        # A folder written by a stream's file sink is read through the sink's
        # commit log, and Spark registers it without catalog partitions.
        if partition_by and not path_exists(spark, posixpath.join(location, "_spark_metadata")):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    else:
        writer = spark.createDataFrame([], schema).write.format("parquet").option("path", location)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(_check(name))
    set_comment(spark, name, comment)


def overwrite_partitions(df: DataFrame, name: str) -> None:
    """Replace exactly the partitions of ``name`` that ``df`` holds rows for.

    Columns are matched by position, partition columns last, as the table
    declares them. Untouched partitions stay as they are, and a failed write
    leaves the old partitions in place.
    """
    spark = df.sparkSession
    cols = spark.table(_check(name)).columns
    partition_by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    rows = _grouped(df.select(*cols), partition_by)
    # A table insert takes the mode from the session only; an option of the
    # writer would be ignored, and all other partitions lost.
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(mode, before)


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Read ``name`` after dropping any cached file listing of it.

    A stream's micro-batches write through their own session, so the caller's
    session must refresh before it reads what they stored.
    """
    spark.catalog.refreshTable(_check(name))
    return spark.table(name)


def empty_partition(spark: SparkSession, name: str, column: str, value) -> None:
    """Overwrite one partition of ``name`` with no rows.

    A static partition overwrite removes the partition's files, so the rows
    cannot reappear when partitions are later recovered from the folder.
    """
    table = spark.table(_check(name))
    data_cols = [f for f in table.schema.fields if f.name != column]
    view = f"_empty_{uuid.uuid4().hex}"
    spark.createDataFrame([], T.StructType(data_cols)).createOrReplaceTempView(view)
    if isinstance(value, dt.date):
        literal = f"DATE'{value.isoformat()}'"
    else:
        literal = "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    cols = ", ".join(f"`{f.name}`" for f in data_cols)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{column}` = {literal}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
