"""Parquet table sinks with atomic writes, so an interrupted job never exposes a partial write."""
