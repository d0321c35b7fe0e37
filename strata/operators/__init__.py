"""Reusable DataFrame operators: deduplication, merges, rules, run-date neighbours, graphs, sketches."""
