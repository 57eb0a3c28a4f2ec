"""End-to-end pipelines that load directories of JSON files into the star schema."""
