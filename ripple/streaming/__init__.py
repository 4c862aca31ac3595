"""Structured Streaming building blocks: running queries to completion, the end
of a stream, and rows and values held in keyed state."""
