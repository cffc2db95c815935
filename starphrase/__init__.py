"""Phrase analytics for star-rated app reviews, on Apache Spark."""

__version__ = "0.1.0"
