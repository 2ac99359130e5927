"""Farebox: PySpark batch and streaming jobs for a taxi-trip warehouse."""

__version__ = "0.1.0"
