"""Incremental ingestion of arriving rating files."""

from marquee.streaming.ingest import ingest_rating_files

__all__ = ["ingest_rating_files"]
