"""Streams and the scheduled run read tables stored as folders of part files."""

from __future__ import annotations

import pytest

from ridetime.plans import jobs
from ridetime.sources.tables import read_table
from tests.oracle import spark_rows


@pytest.fixture(scope="module")
def part_files(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("snapshots", "bucket_objects", "zones", "landing_files"):
        parts = 3 if name in ("snapshots", "bucket_objects") else 1
        read_table(spark, sf001, name).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_scheduled_run_equals_batch_also_after_a_second_drop(spark, part_files, sf001):
    def check():
        want = spark_rows(jobs.build_ride_stats(spark, part_files))
        assert want and spark_rows(jobs.daily_refresh(spark, part_files)) == want

    check()
    late = read_table(spark, sf001, "snapshots").limit(50)
    late.selectExpr("concat('late/', file_path) file_path", "* except (file_path)").write.mode("append").parquet(f"{part_files}/snapshots.parquet")
    check()
