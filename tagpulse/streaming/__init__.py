"""Structured Streaming versions of the trend jobs, with checkpoints and idempotent sinks."""
