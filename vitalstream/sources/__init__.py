"""Batch and streaming sources: Parquet tables and Kafka topics."""
