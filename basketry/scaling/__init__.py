"""Checkpointing, size-aware joins and row numbering for large, skewed datasets."""
