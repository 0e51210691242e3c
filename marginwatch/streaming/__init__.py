"""Structured Streaming jobs: notice file ingest, closes upsert, current margins, an
incrementally maintained margin_var and alerts for new margins."""

__all__ = [
]
