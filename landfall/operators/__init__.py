"""General-purpose DataFrame operators, all of which tolerate heavy key skew."""
