"""Incremental maintenance of stored tables. Every job can be safely interrupted and rerun."""
