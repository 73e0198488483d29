"""Column expressions: numbers, timestamps, temperature bands, labels, JSON and aggregates."""
