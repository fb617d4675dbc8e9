"""Naive reference implementations that share no code with the library, and helpers to compare results against them."""
