"""Analytical reports. Each pre-aggregates the facts before name lookups and window functions."""
