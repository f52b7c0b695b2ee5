"""Column expressions for numbers, timestamps, text and JSON."""
