"""Batch operators: version filtering, stop entries, statistics, delays, checks."""
