"""Forecasting and machine learning queries."""
