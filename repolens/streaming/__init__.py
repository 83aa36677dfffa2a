"""Streaming and incremental ingest: keep tables and reports current as exports land."""
