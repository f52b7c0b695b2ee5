"""Models trained on the store's tables."""
