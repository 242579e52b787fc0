"""Readers and writers. Writers create new directories and never overwrite or delete data."""
