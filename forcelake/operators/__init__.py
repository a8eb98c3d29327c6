"""General-purpose DataFrame operators. Those that group or sort rows are designed for heavily skewed keys."""
