"""NumPy kernels that run inside tasks, on Arrow batches that Spark has already joined or grouped.

Limited to logic that built-in expressions cannot express: sorting intersections along edges, tracing rings, and
recursion. Each kernel is vectorized over all rows of a batch. Points are represented as complex numbers ``x + y j``.
"""
