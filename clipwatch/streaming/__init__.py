"""Incremental ingestion of clip uploads with Structured Streaming."""
