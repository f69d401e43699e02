"""Structured Streaming jobs that process files as they arrive instead of on a schedule."""
