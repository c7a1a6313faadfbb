"""Structured Streaming versions of the channel report and the top-reacted list."""
