"""Column expressions for URL normalization, dates, JSON values, IDs, text analysis and HTML parsing."""
