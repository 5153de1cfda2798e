"""Batch jobs that write tables. Each can be rerun after a failure, and none modifies a source."""
