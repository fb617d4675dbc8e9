"""Text utilities for use within a task: size-bounded slicing, and tokens and code points as flat arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from planara.kernels.arrays import mark_run_starts
from planara.llm.columns import text_or_empty

SLICE_BYTES = 1 << 20

_SPACE = ord(" ")


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in text order: each word's row index and its index into the ``distinct`` vocabulary."""

    row: np.ndarray
    number: np.ndarray
    distinct: pa.Array

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start indices of all windows of ``width`` words that fit within a single text."""
        end_rows = self.row[width - 1 :]
        return np.flatnonzero(self.row[: len(end_rows)] == end_rows)

    def window_numbers(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return an ID per window. Two windows share an ID if and only if they have the same word sequence."""
        window_ids = self.number[starts]
        for offset in range(1, width):
            window_ids = factorize(
                window_ids * len(self.distinct) + self.number[starts + offset]
            )
        return window_ids


def sanitize_text(col_name: str) -> Column:
    """Make a text column safe for Arrow by replacing invalid UTF-8 and converting nulls to empty strings."""
    return F.make_valid_utf8(F.expr(text_or_empty(col_name)))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    col_name: str,
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to a text column one slice at a time, so its memory use grows only with the longest text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[text_slice])
                for text_slice in iter_text_slices(texts, max_bytes)
            ]
        )

    return F.arrow_udf(apply_in_slices, result_type)(sanitize_text(col_name))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return iter_slices_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def iter_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield one or more consecutive slices, each totalling less than ``max_size`` excluding its last item."""
    starts = np.flatnonzero(mark_run_starts((np.cumsum(sizes) - sizes) // max_size))
    return (
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(sizes)])
    )


def groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with equal values in the numeric key columns."""
    buffered, current_key = [], None
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(*columns)).tolist(), len(batch)]
        ):
            key = [column[start] for column in columns]
            if buffered and key != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch[start:end])
            current_key = key
    if buffered:
        yield pa.concat_batches(buffered)


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(word_lists.flatten(), "")
    words = word_lists.flatten().filter(is_non_empty).dictionary_encode()
    rows = pc.list_parent_indices(word_lists).filter(is_non_empty)
    return TokenizedWords(
        rows.to_numpy(), words.indices.to_numpy().astype(np.int64), words.dictionary
    )


def to_object_array(texts: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings or bytes. Many times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the total length."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if is_large else np.int32)[
        texts.offset :
    ][: len(texts) + 1]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(
    data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the output of :func:`to_utf8_bytes` at text boundaries and at ``split_points``.

    Returns the dictionary-encoded chunks and the number of chunks before each offset.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, separated and surrounded by spaces, and the positions of those spaces."""
    joined = " ".join(["", *to_object_array(texts), ""])
    boundaries = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy() + 1)])
    return np.frombuffer(joined.encode("utf-32-le"), np.int32), boundaries


def normalize_code_points(
    code_points: np.ndarray, should_keep: Callable[[str], bool]
) -> np.ndarray:
    """Lowercase the characters that satisfy ``should_keep`` and replace all others with spaces."""
    table = np.bincount(code_points)
    present = np.flatnonzero(table)
    table[present] = [
        ord(char.lower()[0]) if should_keep(char) else _SPACE
        for char in map(chr, present.tolist())
    ]
    return table[code_points]


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as dense integer codes starting at 0."""
    return pd.factorize(values)[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
