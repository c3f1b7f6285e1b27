"""Skew-resistant joins, window functions and rankings."""
