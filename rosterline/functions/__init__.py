"""Column expressions (keys, text, JSON, addresses, draws) and the NumPy helpers run inside tasks."""
