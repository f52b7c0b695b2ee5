"""Transforms for articles and impact judgements."""
