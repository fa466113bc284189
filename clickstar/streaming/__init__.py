"""Structured Streaming jobs: the micro-batch star loader and stream monitors."""
