"""Structured Streaming jobs that incrementally update warehouse tables. Late data is never dropped."""
