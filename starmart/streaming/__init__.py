"""Structured Streaming versions of the loads and event-time reports."""
