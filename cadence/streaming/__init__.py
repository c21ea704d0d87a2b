"""Structured Streaming jobs: window statistics, raw landing, routing, dedupe, sessions and monitoring."""
