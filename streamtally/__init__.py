"""Batch and streaming analytics for text and scored events, built on Spark DataFrames."""

__version__ = "0.1.0"
