"""Structured Streaming jobs. Each takes a namespace and a streaming DataFrame and returns a writer for ``sink.start``."""
