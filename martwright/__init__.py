"""Spark reports and warehouse maintenance jobs for airline, rental, marketing and HR data."""

__version__ = "0.1.0"
