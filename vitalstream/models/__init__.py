"""Vocabulary and classifiers used by detectors."""
