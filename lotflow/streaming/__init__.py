"""Structured Streaming versions of the loads, for responses stored continuously."""
