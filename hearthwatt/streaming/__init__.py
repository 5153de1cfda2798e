"""Structured Streaming jobs that incrementally update tables as new source data arrives.

Data can arrive days late and must still be processed, so no watermarks are used. Without them,
Spark's state store would have to retain the full history. These jobs keep their state in
time-partitioned tables instead, and each micro-batch reads and writes only the partitions around
its own time range.
"""
