"""Structured Streaming jobs that update the warehouse as new files arrive."""
