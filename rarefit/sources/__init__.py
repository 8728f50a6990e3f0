"""Readers and writers for the delivered tables."""
