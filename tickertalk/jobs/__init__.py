"""Batch jobs that maintain tables. Each is safe to rerun, including after a crash."""
