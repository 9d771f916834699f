"""Preparing text, chat and embedding corpora for language-model training.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and the job that applies it to a folder of tables.
"""
