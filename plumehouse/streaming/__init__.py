"""Structured Streaming jobs that incrementally update tables.

Readings can arrive more than a year late and must not be dropped, so no watermarks are used. Jobs with bounded
state (one entry per site or monitor) use Spark's state store. Jobs whose state grows over time keep it in a
partitioned table instead. Each micro-batch appends only the rows it changes.
"""
