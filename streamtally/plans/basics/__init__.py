"""The individual steps that make up the jobs, each applied in isolation to a whole table."""
