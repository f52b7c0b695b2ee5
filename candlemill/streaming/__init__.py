"""Structured Streaming jobs that update a store incrementally as files arrive."""
