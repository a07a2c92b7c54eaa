"""Ingest monthly CSV deliveries into the Parquet lake, then load them into the typed raw tables."""
