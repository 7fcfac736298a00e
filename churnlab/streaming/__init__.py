"""Structured Streaming jobs that incrementally update stored tables.

Each job stores its checkpoint next to its table, so restarting with the same path resumes it. By
default, a job processes all available data and stops; pass a trigger interval as ``every``, such as
``"1 minute"``, to keep it running. No job uses a watermark, because late events must always count.
"""
