"""Structured Streaming jobs: continuous extract loading, live statistics,
hourly request counts and request answering, with idempotent per-batch
storage."""
