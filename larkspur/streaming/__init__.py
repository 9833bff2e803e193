"""Structured Streaming jobs for records and files that keep arriving.

Every job reads with a declared schema, keeps its progress and state in a checkpoint folder
and writes through an idempotent sink, so stopping and restarting it -- or losing an executor
mid-batch -- neither repeats nor skips input.  Runs use ``trigger(availableNow=True)``: they
process everything that has landed, in micro-batches, and stop, which suits a scheduled load.
"""
