"""Quantile binning: split values into buckets with roughly equal counts."""

from planara.functions.literals import Sql, doubles


def approx_quantile_boundaries(value: Sql, n_buckets: int) -> Sql:
    """Build an aggregate for the ascending boundaries between buckets, each accurate to 1/1000 of a bucket."""
    return f"percentile_approx({value}, {doubles(i / n_buckets for i in range(1, n_buckets))}, {1000 * n_buckets})"


def interval(boundaries: Sql, value: Sql, n_buckets: int) -> Sql:
    """Find a value's bucket index (the number of boundaries less than or equal to it) by binary search."""
    steps = ", ".join(str(1 << bit) for bit in reversed(range(n_buckets.bit_length())))
    next_index = f"IF(get({boundaries}, _at + _step - 1) <= {value}, _at + _step, _at)"
    return f"aggregate(array({steps}), 0, (_at, _step) -> {next_index})"
