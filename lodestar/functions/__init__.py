"""Column expressions: text cleaning, surrogate keys, calendar attributes, money sums."""
