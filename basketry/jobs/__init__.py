"""Batch jobs that read and write files or persisted tables."""
