"""Operators of pricelens."""
