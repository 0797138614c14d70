"""Structured Streaming jobs: merge landed files and responses as they arrive."""
