"""Structured Streaming sources, sinks, runs and stateful feature joins."""
