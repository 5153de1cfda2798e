"""Relational operators that Spark lacks, or can only run with a single task per key.

The operators take column names and contain no sensor-specific logic. They stay parallel under
heavy key skew without dropping or sampling rows.
"""
