"""Structured Streaming jobs: bronze landing, live silver and hourly tables, real-time detection."""
