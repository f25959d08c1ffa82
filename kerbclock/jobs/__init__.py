"""Batch jobs that publish tables. All are safe to rerun after a failure."""
