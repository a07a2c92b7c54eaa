"""A taxi-trip warehouse on Apache Spark: ingestion, models, data tests, reports and streams."""

__version__ = "0.1.0"
