"""General-purpose DataFrame operators that stay parallel under data skew."""
