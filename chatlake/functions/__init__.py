"""Column expressions: patterns, text extraction, calendar and header parsing."""
