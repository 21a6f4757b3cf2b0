"""Data-quality reports on dropped and invalid records in the alert pipeline."""
