"""Spark jobs that ingest social posts about stocks and turn them into metrics and rankings."""

__version__ = "0.1.0"
