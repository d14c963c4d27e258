"""Listening-history analytics on Spark: ingest, deduplicate, rank, count and export plays."""
