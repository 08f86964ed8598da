"""Batch jobs, with one package per domain.

Each package's modules operate on caller-supplied DataFrames and tables. Its `queries` module exposes them as entry
points taking (spark, data_dir). Queries that write tables use a new directory in the shared scratch space.
"""
