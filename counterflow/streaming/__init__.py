"""Structured Streaming jobs that incrementally update stored tables.

Readings can arrive minutes to years late and must not be dropped, so no job uses a watermark. Instead, every
update is idempotent and order-independent, which also makes restarts safe.
"""
