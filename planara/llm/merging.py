"""Byte pair encoding (BPE) of a single word, and vocabulary path resolution."""

import heapq
import os
from collections.abc import Iterator, Mapping
from itertools import pairwise

Ranks = Mapping[tuple[str, str], int]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def iter_bpe_merges(word: str, ranks: Ranks) -> Iterator[tuple[int, int, int]]:
    """Yield ``(rank, start, end)`` for each merge, taking the lowest-ranked adjacent pair first (leftmost on ties)."""
    get_rank, length = ranks.get, len(word)
    token_end = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    heap = [
        (rank, i, i + 1, i + 2)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, start, middle, end = heapq.heappop(heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        yield rank, start, end
        token_end[start], token_end[middle], prev_start[end] = end, -1, start
        if (
            start
            and (rank := get_rank((word[prev_start[start] : start], word[start:end])))
            is not None
        ):
            heapq.heappush(heap, (rank, prev_start[start], start, end))
        if (
            end < length
            and (rank := get_rank((word[start:end], word[end : token_end[end]])))
            is not None
        ):
            heapq.heappush(heap, (rank, start, end, token_end[end]))
