"""Exact DataFrame operators over friend lists and profiles."""
