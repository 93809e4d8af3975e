"""Streaming jobs for game messages and events."""
