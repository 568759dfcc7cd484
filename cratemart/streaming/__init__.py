"""Structured Streaming jobs that incrementally update mart tables from the feeds.

Rows can arrive months late or be duplicated at any time, and each must be counted exactly once.
A watermark would drop late rows, and without one the streaming state on the executors would grow
unbounded. These jobs therefore keep their state in Parquet tables, and each micro-batch reads only
the months or shards it affects. Each table tracks which batches or rows it contains, so replaying
a batch after a restart is idempotent.
"""
