"""Generic DataFrame operators, independent of the warehouse schema.

All operators tolerate data skew: work stays distributed even when a single key, or a group of
duplicate rows, accounts for a large share of the input.
"""
