"""Functions of pricelens."""
