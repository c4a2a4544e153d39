"""Structured Streaming: sources, sinks, monitors and stored feed tables."""
