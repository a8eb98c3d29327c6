"""Spark jobs that turn force-sensor exercise uploads into a Parquet dataset and analyse it."""

__version__ = "0.1.0"
