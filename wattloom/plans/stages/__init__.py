"""Intermediate output of each cleaning stage."""
