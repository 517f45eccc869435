"""Streaming of pricelens."""
