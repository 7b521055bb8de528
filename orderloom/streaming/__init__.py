"""Structured Streaming jobs. Each `start_*` function returns the running query.

Jobs never drop late-arriving data, and each resumes from its checkpoint without data loss or
duplicates.
"""
