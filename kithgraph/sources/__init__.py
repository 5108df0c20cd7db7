"""Readers and writers for typed tables, the two text inputs, reports and the batch state store."""
