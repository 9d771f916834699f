"""Feed and collector health, computed from the landed snapshots.

Per-file measures (polls, vehicles, failures) are array expressions over the
nested ``lines`` column, so a report that needs only them never explodes
vehicles; per-poll reports explode ``lines`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TZ
from ridetime.functions import (
    collector_of,
    error_type,
    failed_poll_count,
    local_time,
    parse_instant,
    poll_count,
    snapshot_tail,
    vehicle_count,
    vehicles_in_polls,
)
from ridetime.operators.cleaning import explode_polls
from ridetime.operators.joins import join_on_hot_keys, join_on_keys
from ridetime.operators.percentiles import observed_percentiles


def run_summary(snapshots: DataFrame) -> DataFrame:
    """Per file: feed address, parsed run time, polls, vehicles and failed polls."""
    return snapshots.select(
        "file_path",
        "source",
        parse_instant("run_at").alias("run_at"),
        poll_count("lines").alias("lines"),
        vehicles_in_polls("lines").alias("vehicles"),
        failed_poll_count("lines").alias("failed"),
    )


def run_health(summary: DataFrame) -> DataFrame:
    """'fail' when a run made polls and all of them failed, else 'ok'."""
    return summary.withColumn(
        "status",
        F.when((F.col("lines") > 0) & (F.col("failed") == F.col("lines")), F.lit("fail")).otherwise(F.lit("ok")),
    )


def collector_run_report(snapshots: DataFrame) -> DataFrame:
    """One row per run: polls, vehicles, failures and the health verdict."""
    return run_health(run_summary(snapshots)).select("file_path", "run_at", "lines", "vehicles", "failed", "status")


def feed_health_hourly(snapshots: DataFrame) -> DataFrame:
    """Per feed address and UTC hour of the run: runs, polls, failures,
    all-failed runs and vehicles. Per-file counts are summed with a partially
    aggregated ``groupBy``, so a busy feed does not overload one task."""
    runs = run_health(run_summary(snapshots))
    return (
        runs.where(F.col("run_at").isNotNull())
        .groupBy("source", F.date_trunc("hour", "run_at").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("lines").cast("bigint").alias("polls"),
            F.sum("failed").cast("bigint").alias("failed_polls"),
            F.count(F.when(F.col("status") == "fail", 1)).alias("failed_runs"),
            F.sum("vehicles").cast("bigint").alias("vehicles"),
        )
    )


def poll_outcomes(snapshots: DataFrame) -> DataFrame:
    """One row per poll: outcome ('failed', 'empty' or 'ok'), vehicles, error type."""
    polls = explode_polls(snapshots)
    vs = F.col("response.vs")
    outcome = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(F.col("response").isNull() | vs.isNull() | (F.size(vs) == 0), "empty")
        .otherwise("ok")
    )
    return polls.select(
        "file_path",
        "poll_index",
        "run_at",
        "line",
        "direction",
        "code",
        outcome.alias("outcome"),
        vehicle_count("response").alias("vehicles"),
        error_type("error").alias("error_type"),
    )


def poll_errors_by_type(snapshots: DataFrame) -> DataFrame:
    """Failed polls per (line, direction, code, error type) with first and last run."""
    polls = explode_polls(snapshots).where(F.col("error").isNotNull())
    return polls.groupBy("line", "direction", "code", error_type("error").alias("error_type")).agg(
        F.count(F.lit(1)).alias("failed_polls"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )


def line_availability(snapshots: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per line, direction and local hour of the run: polls, failures, polls
    returning vehicles, and their share."""
    polls = explode_polls(snapshots).where(F.col("run_at").isNotNull())
    with_vehicles = F.col("error").isNull() & (F.coalesce(F.size("response.vs"), F.lit(0)) > 0)
    return (
        polls.groupBy("line", "direction", F.hour(local_time("run_at", tz)).cast("int").alias("hour_local"))
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed"),
            F.count(F.when(with_vehicles, 1)).alias("with_vehicles"),
        )
        .withColumn("availability", F.col("with_vehicles") / F.col("polls"))
    )


def misfiled_snapshots(snapshots: DataFrame) -> DataFrame:
    """Files whose date folder, hour folder or name disagrees with their run time."""
    s = snapshots.select("file_path", parse_instant("run_at").alias("run_at")).where(F.col("run_at").isNotNull())
    s = s.withColumn("expected", snapshot_tail("run_at"))
    ok = (F.col("file_path") == F.col("expected")) | F.col("file_path").endswith(F.concat(F.lit("/"), F.col("expected")))
    return s.where(~ok).select("file_path", "run_at", "expected")


def unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Files that cannot feed the later jobs, with the first reason that applies."""
    reason = (
        F.when(F.col("run_at").isNull() & F.col("source").isNull() & F.col("lines").isNull(), "no_payload")
        .when(parse_instant("run_at").isNull(), "bad_run_at")
        .when(F.col("lines").isNull(), "no_lines")
    )
    return (
        snapshots.select("file_path", "modified_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def content_digests(snapshots: DataFrame) -> DataFrame:
    """(file_path, digest): SHA-256 of each file's content (run_at, source,
    lines) as JSON with nulls written out; files with no content are left out.

    Only 32 bytes per file leave this step, so it is the one pass over the
    (large) content that duplicate detection needs.
    """
    content = F.to_json(F.struct("run_at", "source", "lines"), {"ignoreNullFields": "false"})
    blank = F.col("run_at").isNull() & F.col("source").isNull() & F.col("lines").isNull()
    return snapshots.where(~blank).select("file_path", F.sha2(content, 256).alias("digest"))


def duplicates_from_digests(digests: DataFrame) -> DataFrame:
    """Files whose digest is shared by two or more files, with the group's
    smallest path and size. Group sizes and originals come from a partially
    aggregated ``groupBy``; the join back deals a very large group of copies
    over several tasks."""
    groups = (
        digests.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("file_path").alias("original"))
        .where(F.col("copies") >= 2)
    )
    return join_on_hot_keys(digests, groups, ["digest"], "file_path").select("file_path", "original", "copies")


def duplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Files whose content (run_at, source, lines) repeats another file's."""
    return duplicates_from_digests(content_digests(snapshots))


def collector_runs(snapshots: DataFrame) -> DataFrame:
    """Per run whose run time and at least one request time parse: collector,
    UTC run date, seconds past the minute at start, and the polling span
    (latest request minus run start), in seconds."""
    run_at = parse_instant("run_at")
    last_request = F.array_max(F.transform("lines", lambda p: parse_instant(p.getField("requested_at"))))
    return (
        snapshots.select(
            collector_of("file_path").alias("collector"),
            run_at.alias("run_at"),
            last_request.alias("last_request"),
        )
        .where(F.col("run_at").isNotNull() & F.col("last_request").isNotNull())
        .select(
            "collector",
            F.to_date("run_at").alias("run_date"),
            ((F.unix_micros("run_at") - F.unix_micros(F.date_trunc("minute", "run_at"))) / 1e6).alias(
                "start_delay_s"
            ),
            ((F.unix_micros("last_request") - F.unix_micros("run_at")) / 1e6).alias("poll_span_s"),
        )
    )


def collector_timing_summary(runs: DataFrame) -> DataFrame:
    """Per collector and run date: runs, worst start delay and observed
    p50/p90 of the polling span, from :func:`collector_runs` rows."""
    keys = ["collector", "run_date"]
    pct = observed_percentiles(
        runs, keys, "poll_span_s", {"p50_poll_span_s": 0.5, "p90_poll_span_s": 0.9}, method="band"
    )
    agg = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("runs"), F.max("start_delay_s").alias("max_start_delay_s")
    )
    return join_on_keys(agg, pct, keys).select(
        "collector", "run_date", "runs", "max_start_delay_s", "p50_poll_span_s", "p90_poll_span_s"
    )


def collector_timing(snapshots: DataFrame) -> DataFrame:
    """Per collector and UTC run date: runs, worst start delay past the minute,
    and observed p50/p90 of the polling span."""
    return collector_timing_summary(collector_runs(snapshots))
