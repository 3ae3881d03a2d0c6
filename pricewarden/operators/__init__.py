"""Reusable DataFrame operators for building jobs. None of them reads a table by name."""
