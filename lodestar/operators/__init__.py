"""Generic DataFrame operators: joins that hold under skew, quality rules, keyed merges."""
