"""Plans of pricelens."""
