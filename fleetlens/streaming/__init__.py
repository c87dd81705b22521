"""Structured Streaming jobs that keep fleet results up to date as snapshot files arrive."""
