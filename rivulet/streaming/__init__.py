"""Structured Streaming jobs: sources, exactly-once sinks, state and event-time pipelines."""
