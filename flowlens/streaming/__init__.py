"""Structured Streaming jobs: topic to Parquet store, running counts and previews."""
