"""Structured Streaming jobs: continuous fact merges and absence alerts."""
