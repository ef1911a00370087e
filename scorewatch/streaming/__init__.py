"""Structured Streaming jobs: scoring, drift reports, sliding service metrics and alarms.

Every stream reuses the batch operators' column expressions, so a stream's
final result equals its batch twin over the same rows.
"""
