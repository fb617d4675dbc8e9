"""Running a NumPy step as a column function."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A step maps arrays of equal length to one more.
ArrowKernel = Callable[..., pa.Array]

# A step unfolds each row into hundreds of items. Slices of this many rows keep them within the processor's cache.
_ROW_BATCH_SIZE = 1024


def with_batching(step: ArrowKernel) -> ArrowKernel:
    """The same step, working through its rows a slice at a time."""

    def sliced(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(len(columns[0]), 1), _ROW_BATCH_SIZE)
        return pa.concat_arrays(
            [
                step(*(column.slice(at, _ROW_BATCH_SIZE) for column in columns))
                for at in starts
            ]
        )

    sliced.__name__ = step.__name__.lstrip("_")
    return sliced


def as_udf(step: ArrowKernel, result_type: str) -> Callable[..., Column]:
    """A column function that hands its arguments to a step as Arrow arrays."""
    return F.arrow_udf(with_batching(step), result_type)
