"""Incremental maintenance of stored listings, profiles and results from the change logs."""
