"""Structured Streaming jobs for the append side of the store: live counts, a continuously
deduplicated copy of the figures, and continuous release ingestion."""
