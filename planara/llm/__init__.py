"""Prepare text corpora for language model training: filtering, deduplication, redaction, encoding and sharding.

Unless documented otherwise, each operator returns all input rows, including duplicates, with its output columns added.
An input column with the same name as an output column is overwritten; all others pass through regardless of name.
Null text is treated as an empty string, text is never truncated, and an empty input produces an empty output.
"""
