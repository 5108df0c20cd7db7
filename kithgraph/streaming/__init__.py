"""Structured Streaming jobs.

Rows can arrive days late and must still be processed, so watermarks cannot safely evict state. The jobs
therefore keep their state in persistent tables instead of executor state stores, and merge each
micro-batch into those tables exactly once.
"""
