"""Outputs that are idempotent under retries and replays, on any file system Spark can write to."""
