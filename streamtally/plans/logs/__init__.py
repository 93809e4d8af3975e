"""Batch jobs that process the game's raw log files."""
