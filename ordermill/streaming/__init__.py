"""Structured Streaming jobs that incrementally update tables and reports as files arrive.

Late data is never dropped, so the jobs use no watermarks. Every write is keyed by the
micro-batch number, so replaying a batch after a restart is idempotent.
"""
