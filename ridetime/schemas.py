"""Fixed schemas. The raw schema is applied on read and never inferred:
fields that are often null would otherwise drift in type between runs."""

from __future__ import annotations

from pyspark.sql import types as T

VEHICLE = T.StructType(
    [
        T.StructField("p", T.StringType()),
        T.StructField("a", T.BooleanType()),
        T.StructField("ta", T.StringType()),
        T.StructField("py", T.DoubleType()),
        T.StructField("px", T.DoubleType()),
    ]
)

RESPONSE = T.StructType([T.StructField("hr", T.StringType()), T.StructField("vs", T.ArrayType(VEHICLE))])

POLL = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("sign_main", T.StringType()),
        T.StructField("sign_secondary", T.StringType()),
        T.StructField("requested_at", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("response", RESPONSE),
    ]
)

# One snapshot document: the run's start, the feed address and its polls.
RAW_SNAPSHOT = T.StructType(
    [
        T.StructField("run_at", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("lines", T.ArrayType(POLL)),
    ]
)

# A landed snapshot file: its path relative to the landing root, its
# modification time and the document it holds.
LANDED_SNAPSHOT = T.StructType(
    [T.StructField("file_path", T.StringType()), T.StructField("modified_at", T.TimestampType())]
    + RAW_SNAPSHOT.fields
)

SILVER_COLUMNS = (
    "line",
    "direction",
    "line_code",
    "vehicle",
    "accessible",
    "position_at",
    "lat",
    "lon",
    "run_at",
    "source_file",
)

TRIP_COLUMNS = (
    "trip",
    "line",
    "direction",
    "vehicle",
    "departed_at",
    "arrived_at",
    "ride_minutes",
    "departed_local",
)

STATS_COLUMNS = ("trip", "day_type", "hour_local", "trips", "p50_minutes", "p90_minutes")
