"""Readers and writers for input tables, raw logs, the object store and published results."""
