"""Structured Streaming versions of the cohort jobs.

Streams read the source tables as file streams (new Parquet files are new
rows), keep their state in Spark's state store or in a keyed log under a
checkpoint folder, and write through sinks that are safe to replay:
restarting a query with the same checkpoint folder neither loses nor repeats
rows.
"""
