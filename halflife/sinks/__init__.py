"""Sinks: the key-value store writer and the serving table."""
