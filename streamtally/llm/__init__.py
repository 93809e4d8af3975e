"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Unless documented otherwise, operators take a DataFrame with an integer ``doc_id`` column and a
``text`` column. Null text is treated as empty, and text is always processed in full. Missing and
duplicate ``doc_id`` values are allowed; each operator documents how it handles them.
"""
