"""Structured Streaming jobs that keep the lake current as files arrive."""
