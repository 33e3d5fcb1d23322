"""Chunk-by-chunk processing of a click log with Structured Streaming."""
