"""Column expressions: id normalisation, cursor text, JSON and text analysis."""
