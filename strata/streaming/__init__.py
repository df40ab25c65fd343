"""Structured Streaming jobs: continuous silver sales and incremental customer merges."""
