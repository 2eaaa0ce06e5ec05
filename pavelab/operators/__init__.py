"""Reusable DataFrame operators: cleaning, joins, rollups, profiling, collinearity, models."""
