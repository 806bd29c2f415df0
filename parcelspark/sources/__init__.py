"""Readers and writers for the listing store and its companion tables."""
