"""Readers and writers for input tables, directory trees, word lists, indexes and published results."""
