"""Generic, domain-independent DataFrame operators.

Each is designed for skewed data, where a single hot key may account for a third of the rows.
"""
