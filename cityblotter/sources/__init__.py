"""Readers and writers for the raw exports and the published results."""
