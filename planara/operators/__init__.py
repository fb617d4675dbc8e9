"""Operators that take collections and return DataFrames."""
