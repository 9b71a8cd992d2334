"""Readers for point tables, saved models and point text files, and the report sinks."""
