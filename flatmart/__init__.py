"""Flat resale analytics on Spark: file ingestion, market reports and price models."""

__version__ = "0.2.0"
