"""Readers for tables, text files, file streams and Kafka topics."""
