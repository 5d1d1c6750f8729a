"""General-purpose DataFrame operators that stay correct and parallel under key skew."""
