"""Structured Streaming jobs: per-batch callbacks, the loader and the scorer."""
