"""Merge line fragments end to end into chains."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from planara.kernels.arrays import mark_run_starts


def merge_chains(
    fragments: pa.Table,
    key_cols: Sequence[str],
    next_key_cols: Sequence[str],
    items_col: str,
    group_col: str,
) -> pa.Table:
    """Link fragments within each group by matching ``next_key_cols`` to ``key_cols``, and concatenate their items.

    Each fragment must have at most one predecessor. A cycle becomes a single fragment that is its own successor.
    """
    indices = np.arange(len(fragments))
    links = fragments.select([group_col, *next_key_cols]).append_column(
        "piece", [indices]
    )
    successors = fragments.select([group_col, *key_cols]).append_column(
        "next", [indices]
    )
    links = links.join(
        successors,
        [group_col, *next_key_cols],
        [group_col, *key_cols],
        "inner",
        use_threads=False,
    )
    predecessor = indices.copy()
    predecessor[links["next"].to_numpy()] = links["piece"].to_numpy()

    # Pointer jumping finds the head of each chain and the minimum index of each cycle, where the cycle is broken.
    ancestor, min_index = predecessor, indices
    for _ in range(len(fragments).bit_length()):
        ancestor, min_index = ancestor[ancestor], np.minimum(
            min_index, min_index[ancestor]
        )
    head = np.where(
        (predecessor[ancestor] != ancestor) & (min_index == indices),
        indices,
        predecessor,
    )
    rank = (head != indices).astype(int)
    for _ in range(len(fragments).bit_length()):
        head, rank = head[head], rank + rank[head]

    order = np.lexsort((rank, head))
    bounds = np.append(np.flatnonzero(mark_run_starts(head[order])), len(order))
    lists = fragments[items_col].take(order).combine_chunks()
    merged = {
        name: fragments[name].take(order[bounds[:-1]])
        for name in (group_col, *key_cols)
    }
    merged |= {
        name: fragments[name].take(order[bounds[1:] - 1]) for name in next_key_cols
    }
    merged[items_col] = pa.ListArray.from_arrays(
        lists.offsets.take(bounds), lists.values
    )
    return pa.table(merged)
