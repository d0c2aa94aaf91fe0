"""Incremental ingest of arriving export files with Structured Streaming."""
