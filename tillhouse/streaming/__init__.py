"""Structured Streaming jobs over sale messages and drop folders."""
