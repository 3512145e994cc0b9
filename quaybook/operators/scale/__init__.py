"""Exact, skew-tolerant joins, windows, medians and graph algorithms that split large groups across tasks."""
