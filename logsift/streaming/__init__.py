"""Structured Streaming: sinks, query start-up and the streaming jobs."""
