"""Structured Streaming jobs: landing, facts and maintained results over arriving rows."""
