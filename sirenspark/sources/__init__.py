"""Readers of the raw tables and writers of results (sinks)."""
