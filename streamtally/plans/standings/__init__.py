"""Rankings and summaries of scores."""
