"""Continuous and incremental ingest of landed trip rows."""
