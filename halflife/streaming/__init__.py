"""Structured Streaming: the stateful scorer and the streaming jobs."""
