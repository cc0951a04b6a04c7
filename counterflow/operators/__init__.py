"""General-purpose DataFrame operators that give exact results and scale under data skew."""
