"""Ingest log, listing comparison and daily gaps at their boundaries."""

from __future__ import annotations

import os

from ridetime.operators import monitoring_sql
from ridetime.operators.asof import join_next_event
from ridetime.plans import jobs
from ridetime.sources.catalog import fresh_table
from tests.builders import ts
from tests.oracle import assert_same, duck


def test_each_row_meets_the_first_event_after_it(spark):
    events = [(3, ts("2024-01-02T05:00:00Z")), (2, ts("2024-01-02T05:00:00Z")), (4, ts("2024-01-02T05:30:00Z")), (1, ts("2024-01-04T09:00:00Z")), (9, None)]
    at = {
        "2023-06-01T00:00:00Z": 2, "2024-01-02T05:00:00Z": 2, "2024-01-02T05:00:00.000001Z": 4, "2024-01-02T05:30:01Z": 1,
        "2024-01-03T17:00:00Z": 1, "2024-01-04T09:00:00Z": 1, "2024-01-04T09:00:00.5Z": None,
    }
    rows = spark.createDataFrame([(t, ts(t)) for t in at] + [("none", None)], "name string, at timestamp")
    runs = spark.createDataFrame(events, "id int, started timestamp")
    got = {r.name: r.id for r in join_next_event(rows, "at", runs, "started", "id").collect()}
    assert got == {t: i for t, i in at.items() if i}
    assert join_next_event(rows, "at", runs.limit(0), "started", "id").count() == 0


def test_differing_copies_are_listed(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    jobs.reconcile_landing(spark, folder, prefix="raw/positions/", database="reconcile_test")
    listed = fresh_table(spark, "reconcile_test.landing_differences")
    assert listed.count() > 0
    assert_same(listed, duck(folder), monitoring_sql.SIZE_DIFFERENCES_SQL)
