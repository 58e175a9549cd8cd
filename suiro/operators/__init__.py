"""Reusable DataFrame operators: quality rules, merges, change application,
nearest-neighbour search and distributed ranking."""
