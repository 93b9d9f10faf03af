"""Structured Streaming jobs that incrementally update plain Parquet tables as files arrive."""
