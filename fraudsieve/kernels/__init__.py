"""NumPy arithmetic that tasks apply to their own share of the rows."""
