"""Incremental jobs on Structured Streaming.

Each job reads landed snapshot files as a file stream, keeps its progress in
a checkpoint folder, and ends with a table equal to the batch job over the
same files. Stateless reports use Spark's exactly-once file sink; the keyed
layers (silver, trips, statistics, collection gaps) are upserted per
micro-batch with idempotent partition rewrites, because late files can change
any past key and no watermark may drop them.
"""
