"""Column expressions: masked and browser flags, UTC calendar helpers, ratios."""
