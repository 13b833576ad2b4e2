"""Reusable DataFrame operators that remain distributed even when group sizes are heavily skewed."""
