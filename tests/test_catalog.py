"""Named tables keep their rows whatever happens to a rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridetime.sources import catalog


def rows(spark, name):
    return sorted(r.n for r in catalog.fresh_table(spark, name).collect())


@pytest.mark.parametrize("by", [None, ["part"]])
def test_failed_rebuild_leaves_the_old_rows(spark, by):
    name = f"rebuild_test.t{len(by or [])}"
    catalog.ensure_database(spark, "rebuild_test")
    numbers = lambda first, last: spark.range(first, last, 1, 4).select(F.col("id").alias("n"), (F.col("id") % 3).alias("part"))
    for first in (0, 10, 20):
        catalog.replace_table(numbers(first, first + 7), name, "numbers", by)
        assert rows(spark, name) == list(range(first, first + 7))
        # One of the four parts fails after others were written.
        broken = numbers(50, 90).withColumn("n", F.when(F.col("n") > 85, F.raise_error(F.lit("made to fail"))).otherwise(F.col("n")))
        with pytest.raises(Exception, match="made to fail"):
            catalog.replace_table(broken, name, "numbers", by)
        assert rows(spark, name) == list(range(first, first + 7))
    # A session with an empty catalog finds the last complete version.
    schema = catalog.fresh_table(spark, name).schema
    spark.sql(f"DROP TABLE {name}")
    catalog.create_if_absent(spark, name, schema, by or [], "numbers")
    assert rows(spark, name) == list(range(20, 27))
    # A table may be rebuilt from itself, and partitions upserted into either version.
    catalog.replace_table(catalog.fresh_table(spark, name).where("n > 22"), name, "numbers", by)
    assert rows(spark, name) == [23, 24, 25, 26]
    if by:
        catalog.overwrite_partitions(numbers(90, 91), name)
        assert rows(spark, name) == [23, 25, 26, 90]
    assert spark.catalog.getTable(name).description == "numbers"
    folder = catalog.table_location(spark, "rebuild_test.x").removeprefix("file:")
    assert len([f for f in os.listdir(os.path.dirname(folder)) if f.startswith(name.split(".")[1])]) == 2
