"""Structured Streaming jobs that incrementally update tables.

Events can arrive weeks late or more than once, and none may be dropped, so there is no watermark. Jobs keep
their state in tables partitioned by day rather than in the state store, and each batch reads only the days it
affects. Batch processing is idempotent, so a job can be stopped at any point and restarted on the same
folder.
"""
