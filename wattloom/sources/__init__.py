"""Readers and writers for the input tables, raw CSV folders and clean CSV datasets."""
