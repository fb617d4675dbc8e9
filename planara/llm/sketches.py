"""Bottom-k sketches of shingle sets, and Jaccard similarity comparisons between the documents within a task."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from planara.kernels.arrays import (
    make_list_array,
    expand_ranges,
    mark_run_starts,
    make_struct_array,
)
from planara.llm.batches import TokenizedWords, to_object_array, mix64, split_words

SKETCH_TYPE = "struct<n_shingles: bigint, set_key: binary, sketch: array<bigint>>"

# Takes a query document and candidates, and returns the candidates similar to it. All are identified by row index.
Comparison = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words, or all words of a shorter text. A sketch holds
    the ``sketch_size`` smallest shingle hashes. Its false negative rate at the threshold is below ``miss_rate``.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.fewest_shared < 1
        ):
            raise ValueError(
                f"{self} cannot be met; a low percentage needs a larger sketch"
            )

    @property
    def fewest_shared(self) -> int:
        """Minimum number of hashes two matching texts share in a full union sketch, from the binomial tail bound."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        return sum(tail <= self.miss_rate for tail in accumulate(pmf))

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the distinct shingle hashes of each text in ascending order."""
        return pa.array(self._sets(texts), pa.list_(pa.int64()))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit hash key and bottom-k sketch of each text's shingle set."""
        shingle_sets = self._sets(texts)
        sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
        bottom_k = np.concatenate(
            [hashes[: self.sketch_size] for hashes in shingle_sets]
        )
        row_ids = np.repeat(np.arange(len(texts)), np.minimum(sizes, self.sketch_size))
        keys = [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets]
        return make_struct_array(
            n_shingles=sizes,
            set_key=keys,
            sketch=make_list_array(pa.array(bottom_k), row_ids, len(texts)),
        )

    def by_sketches(self, docs: pa.RecordBatch, fewest_shared: int) -> Comparison:
        """Build an approximate comparison based on each pair's union sketch (the bottom k of both sketches)."""
        sizes = docs["n_shingles"].to_numpy()
        hashes = docs["sketch"].flatten().to_numpy()
        is_filled = np.arange(self.sketch_size) < sizes[:, None]
        ranks = np.full(is_filled.shape, len(hashes))
        ranks[is_filled] = np.searchsorted(np.sort(hashes), hashes)

        def compare(query: int, candidates: np.ndarray) -> np.ndarray:
            query_ranks = ranks[query, : sizes[query]]
            in_query = np.zeros(len(hashes) + 1, bool)
            in_query[query_ranks] = True
            candidates = self._of_fitting_size(sizes, query, candidates)
            shared = in_query[ranks[candidates]]
            overlap = shared.sum(axis=1)
            required = np.minimum(
                self.percent * (sizes[query] + sizes[candidates] - overlap),
                100 * fewest_shared,
            )
            may_match = 100 * overlap >= required
            candidates = candidates[may_match]
            shared = shared[may_match]
            required = required[may_match]
            union_ranks = (
                np.arange(self.sketch_size)
                + np.searchsorted(query_ranks, ranks[candidates])
                - shared.cumsum(axis=1)
                + shared
            )
            return candidates[
                100 * (shared & (union_ranks < self.sketch_size)).sum(axis=1)
                >= required
            ]

        return compare

    def by_texts(self, docs: pa.RecordBatch) -> Comparison:
        """Build an exact Jaccard comparison that uses the words themselves rather than hashes."""
        words = self._words(docs["text"])
        starts = words.window_starts(self.shingle_words)
        pair_keys = np.sort(
            words.row[starts] * len(starts)
            + words.window_numbers(starts, self.shingle_words)
        )
        row_ids, shingles = np.divmod(
            pair_keys[mark_run_starts(pair_keys)], len(starts)
        )
        sizes = np.bincount(row_ids, minlength=len(docs))
        offsets = np.cumsum(sizes) - sizes
        n_distinct = shingles.max() + 1
        max_overlap = np.bincount(
            row_ids[np.bincount(shingles)[shingles] > 1], minlength=len(docs)
        )

        def filter_by_jaccard(
            overlap: np.ndarray, query: int, candidates: np.ndarray
        ) -> np.ndarray:
            return candidates[
                100 * overlap
                >= self.percent * (sizes[query] + sizes[candidates] - overlap)
            ]

        def compare(query: int, candidates: np.ndarray) -> np.ndarray:
            in_query = np.zeros(n_distinct, bool)
            in_query[shingles[offsets[query] : offsets[query] + sizes[query]]] = True
            candidates = filter_by_jaccard(
                np.minimum(max_overlap[query], max_overlap[candidates]),
                query,
                candidates,
            )
            candidate_idx, shingle_idx = expand_ranges(
                offsets[candidates], sizes[candidates]
            )
            return filter_by_jaccard(
                np.bincount(
                    candidate_idx[in_query[shingles[shingle_idx]]],
                    minlength=len(candidates),
                ),
                query,
                candidates,
            )

        return compare

    def _of_fitting_size(
        self, sizes: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        query_size = sizes[query]
        candidate_sizes = sizes[candidates]
        return candidates[
            100 * np.minimum(query_size, candidate_sizes)
            >= self.percent * np.maximum(query_size, candidate_sizes)
        ]

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = self._words(texts)
        starts = words.window_starts(self.shingle_words)
        vocab_hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, to_object_array(words.distinct.cast("binary"))
            ),
            np.uint64,
        )
        word_hashes, hashes = vocab_hashes[words.number], np.zeros(
            len(starts), np.uint64
        )
        for offset in range(self.shingle_words):
            hashes = mix64(hashes + word_hashes[starts + offset])
        bounds = np.searchsorted(words.row[starts], np.arange(len(texts) + 1))
        sorted_hashes = (
            np.sort(hashes[start:end].view(np.int64)) for start, end in pairwise(bounds)
        )
        return [values[mark_run_starts(values)] for values in sorted_hashes]

    def _words(self, texts: pa.Array) -> TokenizedWords:
        """Split texts into words, padding those with too few words for one shingle with empty strings."""
        words = split_words(pc.ascii_lower(texts))
        counts = np.bincount(words.row, minlength=len(texts))
        pad_rows = np.repeat(
            np.arange(len(texts)),
            np.maximum(self.shingle_words - counts, 0) * (counts > 0),
        )
        pad_positions = np.cumsum(counts)[pad_rows]
        distinct = pa.concat_arrays(
            [words.distinct, pa.array([""], words.distinct.type)]
        )
        return TokenizedWords(
            np.insert(words.row, pad_positions, pad_rows),
            np.insert(words.number, pad_positions, len(words.distinct)),
            distinct,
        )


def find_cluster_representatives(compare: Comparison, sides: np.ndarray) -> np.ndarray:
    """Return, for each document, the lowest row index in its connected component of the similarity graph.

    Only pairs whose ``sides`` sum to 0 are compared, and pairs already in the same cluster are skipped.
    """
    representatives = np.arange(len(sides))
    unvisited = np.ones(len(sides), bool)
    for root in range(len(sides)):
        stack, unvisited[root] = [root] if unvisited[root] else [], False
        while stack:
            node = stack.pop()
            if len(candidates := np.flatnonzero(unvisited & (sides == -sides[node]))):
                matches = compare(node, candidates)
                representatives[matches], unvisited[matches] = root, False
                stack.extend(matches.tolist())
    return representatives
