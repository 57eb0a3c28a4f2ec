"""The star schema: a `songplays` fact table with `songs`, `artists`, `users` and `time` dimensions."""
