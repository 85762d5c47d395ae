"""Reusable DataFrame operators: cleaning, ranking, per-player rows, grouping."""
