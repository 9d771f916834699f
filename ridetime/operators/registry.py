"""Watchlist and line registry: which feed line codes to poll.

The watchlist holds public line names (``<number>-<suffix>``) and directions
as typed by hand; the registry holds the feed's search results. Both are
small dimension tables, but they are joined with plain equi-joins and left to
the planner, which broadcasts them while they stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.functions import split_line_name
from ridetime.operators.cleaning import explode_polls
from ridetime.operators.joins import join_on_keys


def load_watchlist(watchlist: DataFrame) -> DataFrame:
    """Distinct (line, direction) pairs, text kept exactly as written."""
    return watchlist.select("line", "direction").distinct()


def distinct_lines(watchlist: DataFrame) -> DataFrame:
    """Distinct line names, ascending by code point (binary string order)."""
    return watchlist.select("line").distinct().orderBy("line")


def split_line_names(watchlist: DataFrame) -> DataFrame:
    """Each distinct name split at its last hyphen into number and suffix."""
    number, suffix = split_line_name("line")
    return watchlist.select("line").distinct().select("line", number.alias("number"), suffix.alias("suffix"))


def match_registry(watchlist: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows whose term, number and suffix match a watched name.

    Every direction the registry returns stays; repeated rows collapse.
    """
    names = split_line_names(watchlist).where(F.col("number").isNotNull())
    r = registry.select("term", "lt", "tl", "sl", "cl", "tp", "ts")
    cond = (
        (names["line"] == r["term"])
        & (names["number"] == r["lt"])
        & (names["suffix"] == r["tl"].cast("string"))
    )
    return (
        names.join(r, cond, "inner")
        .select(
            names["line"].alias("line"),
            r["sl"].alias("direction"),
            r["cl"].alias("code"),
            r["tp"].alias("sign_main"),
            r["ts"].alias("sign_secondary"),
        )
        .distinct()
    )


def restrict_to_watchlist(codes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of ``codes`` whose (line, direction) is watched.

    A semi-join keeps each row at most once, however often the pair is
    repeated in the watchlist; a null direction matches nothing.
    """
    return codes.join(load_watchlist(watchlist), ["line", "direction"], "left_semi")


def resolve_watchlist(watchlist: DataFrame, registry: DataFrame) -> DataFrame:
    """Line codes and signs of the watched (line, direction) pairs."""
    return restrict_to_watchlist(match_registry(watchlist, registry), watchlist)


def missing_lines(watchlist: DataFrame, registry: DataFrame) -> DataFrame:
    """Watched pairs the registry does not resolve, sorted by line then direction
    (null first). Set difference treats nulls as equal values."""
    resolved = resolve_watchlist(watchlist, registry).select("line", "direction")
    return (
        load_watchlist(watchlist)
        .subtract(resolved)
        .orderBy(F.col("line").asc(), F.col("direction").asc_nulls_first())
    )


def poll_code_audit(snapshots: DataFrame, watchlist: DataFrame, registry: DataFrame) -> DataFrame:
    """Per polled (line, direction, code): polls, first and last run, and
    whether the triple is the registry's current resolution."""
    polls = explode_polls(snapshots)
    seen = polls.groupBy("line", "direction", "code").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )
    resolved = resolve_watchlist(watchlist, registry).select("line", "direction", "code").distinct()
    resolved = resolved.withColumn("resolved", F.lit(True))
    out = join_on_keys(seen, resolved, ["line", "direction", "code"], "left")
    return out.select(
        "line",
        "direction",
        "code",
        "polls",
        "first_run_at",
        "last_run_at",
        F.coalesce(F.col("resolved"), F.lit(False)).alias("resolved"),
    )


def watchlist_status(snapshots: DataFrame, watchlist: DataFrame, registry: DataFrame) -> DataFrame:
    """Per watched pair: resolved codes, polls seen, failures and last poll.

    Polls are aggregated per (line, direction) before they meet the small
    watchlist, so only one row per polled pair crosses the join.
    """
    wanted = load_watchlist(watchlist)
    codes = (
        resolve_watchlist(watchlist, registry)
        .groupBy("line", "direction")
        .agg(F.array_sort(F.collect_set("code")).alias("codes"))
    )
    polls = (
        explode_polls(snapshots)
        .groupBy("line", "direction")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("failed_polls"),
            F.max("run_at").alias("last_run_at"),
        )
    )
    out = join_on_keys(join_on_keys(wanted, codes, ["line", "direction"], "left"), polls, ["line", "direction"], "left")
    codes_col = F.coalesce(F.col("codes"), F.array().cast("array<int>"))
    return out.select(
        "line",
        "direction",
        codes_col.alias("codes"),
        (F.size(codes_col) > 0).alias("resolved"),
        F.coalesce(F.col("polls"), F.lit(0)).cast("bigint").alias("polls"),
        F.coalesce(F.col("failed_polls"), F.lit(0)).cast("bigint").alias("failed_polls"),
        "last_run_at",
    )


def attach_line_metadata(polls: DataFrame, codes: DataFrame) -> DataFrame:
    """Put each resolved line's name, direction and signs on its poll results.

    ``polls`` has code, requested_at, error and response; ``codes`` is
    :func:`resolve_watchlist`; columns that tell runs apart stay. A failed poll stays, with its error set and a
    null response. The resolved codes are few (one per watched line and
    direction), and the planner broadcasts them by their measured size.
    """
    out = ["line", "direction", "code", "sign_main", "sign_secondary", "requested_at", "error", "response"]
    further = [c for c in polls.columns if c not in out]
    return polls.select(*further, "code", "requested_at", "error", "response").join(codes, "code").select(*further, *out)
