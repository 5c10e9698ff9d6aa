"""Where data comes from and goes to: raw Parquet tables, CSV exports, stored tables."""
