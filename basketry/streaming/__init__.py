"""Structured Streaming jobs that incrementally update stored tables.

Late rows are always included, so no job uses a watermark, and results do not depend on row order
or batch boundaries. Each job stores its tables and checkpoint under one path, and resumes from the
checkpoint when restarted with that path.
"""
