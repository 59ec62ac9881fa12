"""Column expressions: text, dates, keys, lookups and JSON."""
