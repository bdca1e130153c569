"""Readers and writers for the graph tables."""
