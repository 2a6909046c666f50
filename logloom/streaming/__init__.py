"""Structured Streaming jobs that incrementally update stored tables.

Log lines can arrive days late and be redelivered at any time, and each must be processed exactly once.
A watermark would drop late data, and without one the executor state would grow unbounded. These jobs
therefore keep their state in the partitioned tables they maintain: each micro-batch writes only its own
changes and commits them together with its batch ID.

Every job takes a streaming DataFrame or a log directory, plus a dedicated store, and returns the running
query. By default it processes the available data and stops; with ``interval="1 minute"`` it keeps running.
"""
