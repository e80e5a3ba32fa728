"""Structured Streaming jobs that incrementally update the fact table and marts as sales files arrive."""
