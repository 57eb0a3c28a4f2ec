"""Data sources: raw JSON directories, archives of landed files, and typed Parquet copies of the feeds."""
