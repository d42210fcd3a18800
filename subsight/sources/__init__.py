"""Readers for input tables, and writers for output tables, exports and intermediate results."""
