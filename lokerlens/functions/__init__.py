"""Column expressions for text, arrays, dates, salaries, JSON, HTML and posting keys."""
