"""Generic DataFrame operators with no restaurant-specific logic.

None of them requires all rows for a key in a single task, so they tolerate arbitrary key skew.
"""
