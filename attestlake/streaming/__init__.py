"""Structured Streaming ingest of landed block files."""
