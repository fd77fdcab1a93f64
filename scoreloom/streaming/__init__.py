"""Structured Streaming jobs for incremental ingestion, feature computation, scoring and drift monitoring."""
