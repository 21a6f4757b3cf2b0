"""Structured Streaming jobs: the real-time device-to-phone pipeline and its materialized views."""
