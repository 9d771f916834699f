"""Jobs: operators chained over stored layers.

``ridetime.plans.jobs`` holds one function per job or report, each taking a
Spark session and the folder of input tables (``<folder>/<name>.parquet``).
"""
