"""Jobs that pass rows through external programs."""
