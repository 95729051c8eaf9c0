"""Meal sales and market basket analysis."""
