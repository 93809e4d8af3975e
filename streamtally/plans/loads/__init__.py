"""Tables maintained by incremental loads."""
