"""Readers and sinks: CSV, JSON, partitioned and merged Parquet, and catalog tables."""
