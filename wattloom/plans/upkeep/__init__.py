"""Incremental processing of new files and revised readings."""
