"""Sinks that write output atomically and idempotently across repeated runs."""
