"""Distributed execution strategies: staging, grid joins and skew handling."""
