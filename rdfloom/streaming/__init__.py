"""Incremental ingest of arriving file deliveries."""
