"""Sources of pricelens."""
