"""Column expressions: outcomes, local time, platform tokens and statistics."""
