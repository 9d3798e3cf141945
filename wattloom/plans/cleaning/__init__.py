"""Queries that clean readings and report the resulting changes."""
