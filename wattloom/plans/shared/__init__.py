"""Inputs and SQL subqueries shared across query packages."""
