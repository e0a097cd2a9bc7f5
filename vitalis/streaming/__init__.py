"""Structured Streaming jobs over uploaded sessions and the device sync log."""
