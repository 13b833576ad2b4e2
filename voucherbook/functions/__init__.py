"""Column expressions shared by all jobs: exact monetary sums, ratios, dates and order outcomes."""
