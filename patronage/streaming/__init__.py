"""Structured Streaming jobs that incrementally update warehouse tables as sale lines and returns arrive."""
