"""Incremental loading of newly landed archives with Structured Streaming."""
