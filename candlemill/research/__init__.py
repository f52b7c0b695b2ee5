"""Factor and return analysis."""
