"""Reusable DataFrame operators: lookups, latest-row selection, ids, diffs."""
