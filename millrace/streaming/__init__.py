"""Structured Streaming: query execution, event-time processing, deduplicated ingestion and stream-stream joins."""
