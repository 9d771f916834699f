"""Readers and writers: the Parquet table folder, snapshot JSON files,
file listings and named tables."""
