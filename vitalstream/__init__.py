"""Score heart vitals from wearables with Spark and generate alerts for positive predictions."""

__version__ = "0.1.0"
