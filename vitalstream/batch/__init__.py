"""Batch jobs that score, rebuild, repair and export the retained data."""
