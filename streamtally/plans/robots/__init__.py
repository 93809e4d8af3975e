"""Robot detection using rules, graph analysis and machine learning."""
