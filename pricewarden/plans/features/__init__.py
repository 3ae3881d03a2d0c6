"""Trailing features and other series derived from each fund's price history."""
