"""Ingest, validate, compute features for and score daily market bars on Apache Spark."""

__version__ = "0.2.0"
