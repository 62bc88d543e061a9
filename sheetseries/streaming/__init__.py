"""Incremental ingest with Structured Streaming: the mailbox export and the report archive."""
