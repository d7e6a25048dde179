"""Structured Streaming ingest of battle logs."""
