"""Detector, monitor and notifier query plans for both batch and streaming DataFrames."""
