"""Sinks: partitioned Parquet tables, and shared scratch space for intermediate results."""
