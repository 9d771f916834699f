"""ridetime: bus ride times between zones, computed with Apache Spark.

Raw vehicle-position snapshots (one nested JSON document per collector run)
flow through three layers:

* bronze - every landed snapshot, still nested, appended incrementally;
* silver - one validated, deduplicated row per vehicle track and GPS time;
* gold   - zone-to-zone trips and their typical (p50) and bad-day (p90)
  ride minutes per trip, day type and local hour.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans the whole job and no Python runs
per row. Subpackages:

``functions``  Column expressions (distance, time parsing, keys).
``sources``    Readers and writers: snapshot files, tables, listings.
``operators``  DataFrame -> DataFrame building blocks.
``plans``      Jobs that chain operators and store layers.
``streaming``  Incremental forms of the jobs on Structured Streaming.
"""

__all__ = ["config"]
