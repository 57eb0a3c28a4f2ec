"""Data quality checks on source deliveries and loaded tables."""
