"""Batch and streaming word counts and text reports."""
