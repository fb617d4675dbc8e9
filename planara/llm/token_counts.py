"""Count byte-level BPE tokens without materializing them.

A vocabulary entry does not always encode to a single token, because the merge order may split it differently. Each
entry is therefore encoded once up front to find those that do. Tasks run BPE merges only on the other pre-tokens.
"""

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from planara.kernels.arrays import mark_run_starts, make_struct_array
from planara.llm.batches import (
    to_object_array,
    split_bytes,
    apply_text_kernel,
    to_utf8_bytes,
)
from planara.llm.columns import with_struct_fields
from planara.llm.merging import Ranks, iter_bpe_merges

_SLICE_BYTES = 4 << 20
# Pre-tokens up to this many bytes use vectorized merging. That is quadratic in length, so longer ones use a heap.
_SHORT_CHUNK_BYTES = 64
# Character classes used by byte-level pre-tokenization; class 0 is everything else.
_CHAR_CLASS_PATTERNS = {1: r"\p{L}", 2: r"\p{N}", 3: r"\s"}
_WHITESPACE_CLASS = 3
# English contraction suffixes that form separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


class MergeTable:
    """Ranked BPE merges of byte strings, represented as Latin-1 text. A single byte's token ID is its value."""

    def __init__(self, pairs: list[tuple[str, str]]):
        self.ranks: Ranks = {
            pair: rank for rank, pair in enumerate(dict.fromkeys(pairs))
        }
        tokens = [
            *map(chr, range(256)),
            *(part for pair in pairs for part in (*pair, "".join(pair))),
        ]
        token_ids = {
            token: token_id for token_id, token in enumerate(dict.fromkeys(tokens))
        }
        self._keys = pd.Index(
            [token_ids[left] << 32 | token_ids[right] for left, right in self.ranks],
            np.int64,
        )
        self._results = np.array(
            [token_ids[left + right] for left, right in self.ranks], np.int32
        )

    def merged_lengths(self, words: pa.Array) -> np.ndarray:
        """Return each word's token count. Words of equal length apply their best merge as a batch, longest first."""
        data, offsets = to_utf8_bytes(words)
        sizes = np.diff(offsets)
        lengths = sizes.astype(np.int64)
        for word_idx in np.flatnonzero(sizes > _SHORT_CHUNK_BYTES):
            word_bytes = (
                data[offsets[word_idx] : offsets[word_idx + 1]]
                .tobytes()
                .decode("latin-1")
            )
            lengths[word_idx] -= sum(1 for _ in iter_bpe_merges(word_bytes, self.ranks))
        active = np.empty(0, np.int64)
        symbols = np.empty((0, _SHORT_CHUNK_BYTES), np.int32)
        ranks = self._ranks(symbols[:, :-1], symbols[:, 1:])
        for width in range(_SHORT_CHUNK_BYTES, 1, -1):
            new_idx = np.flatnonzero(sizes == width)
            word_bytes = data[offsets[new_idx, None] + np.arange(width)]
            active = np.append(active, new_idx)
            symbols = np.vstack([symbols, word_bytes])
            ranks = np.vstack(
                [ranks, self._ranks(word_bytes[:, :-1], word_bytes[:, 1:])]
            )
            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(merge_pos)), merge_pos] < len(self._results)
            active, (symbols, ranks) = active[can_merge], self._merge(
                symbols[can_merge], ranks[can_merge], merge_pos[can_merge]
            )
            lengths[active] -= 1
        return lengths

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``merge_pos`` in each row and return the updated symbols and pair ranks."""
        rows = np.arange(len(merge_pos))
        is_before = np.arange(ranks.shape[1]) < merge_pos[:, None]
        symbols = np.where(is_before, symbols[:, :-1], symbols[:, 1:])
        symbols[rows, merge_pos] = self._results[ranks[rows, merge_pos]]
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for pair_pos in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < ranks.shape[1]))
            ranks[rows, pair_pos[rows]] = self._ranks(
                symbols[rows, pair_pos[rows]], symbols[rows, pair_pos[rows] + 1]
            )
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs with no merge rule get -1, which wraps to the maximum uint32."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._keys.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary: merge table, single-token entries, special tokens and character class lookup."""

    table: MergeTable
    whole_tokens: pa.Array
    specials: tuple[str, ...]
    classes: np.ndarray

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        specials_pattern = "|".join(
            map(re.escape, sorted(self.specials, key=len, reverse=True))
        )
        segments = pc.split_pattern_regex(texts, specials_pattern or r"[^\s\S]")
        data, offsets = to_utf8_bytes(segments.values)
        char_offsets = np.flatnonzero(data >> 6 != 2)
        pre_tokens, bounds = split_bytes(
            data, offsets, char_offsets[self._pre_token_starts(segments.values)]
        )
        distinct = pre_tokens.dictionary.cast("large_binary")
        to_merge = pc.indices_nonzero(pc.invert(pc.is_in(distinct, self.whole_tokens)))
        counts = np.ones(len(distinct), np.int64)
        counts[to_merge.to_numpy()] = self.table.merged_lengths(distinct.take(to_merge))
        prefix_sums = np.append(0, np.cumsum(counts[pre_tokens.indices.to_numpy()]))
        segment_offsets = segments.offsets.to_numpy()
        return (
            np.diff(prefix_sums[bounds[segment_offsets]]) + np.diff(segment_offsets) - 1
        )

    def _pre_token_starts(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of pre-token starts: contractions and runs of one character class with any leading space."""
        code_points = np.frombuffer(
            "".join([*to_object_array(texts), "  "]).encode("utf-32-le"), np.int32
        )
        classes = self.classes[code_points]
        is_text_start = np.zeros(len(code_points), bool)
        is_text_start[np.cumsum(pc.utf8_length(texts).to_numpy())] = True
        is_start = mark_run_starts(classes) | is_text_start
        is_whitespace = classes == _WHITESPACE_CLASS
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
        )
        is_start[last_whitespace], is_start[last_whitespace + 1] = True, code_points[
            last_whitespace
        ] != ord(" ")
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix[1:], 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_text_start[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + len(suffix)] = False, True
        return is_start[:-2]


@cache
def load_vocabulary(path: str) -> ByteVocabulary:
    """Load a ``tokenizers`` JSON file and precompute its single-token entries. Accepts only plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        )
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    # The file encodes bytes with no visible Latin-1 character as code points starting at 256.
    to_latin = dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if not chr(byte).isprintable() or chr(byte) == " "
            ),
            256,
        )
    )
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    table = MergeTable(
        [(left.translate(to_latin), right.translate(to_latin)) for left, right in pairs]
    )
    entries = pa.array(
        [entry.translate(to_latin).encode("latin-1") for entry in model["vocab"]],
        pa.large_binary(),
    )
    whole_tokens = entries.filter(table.merged_lengths(entries) == 1)
    return ByteVocabulary(
        table,
        whole_tokens,
        tuple(token["content"] for token in added_tokens),
        _build_character_classes(),
    )


def count_tokens(
    docs: DataFrame, vocabulary: ByteVocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text; both are 0 for null or empty text.

    No BOS or EOS token is added. A special token counts as one token wherever it appears.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        return make_struct_array(
            n_bytes=pc.binary_length(texts).cast("int64"),
            n_tokens=vocabulary.count(texts),
        )

    return with_struct_fields(
        docs,
        apply_text_kernel(
            count_batch, text, "struct<n_bytes: bigint, n_tokens: bigint>", _SLICE_BYTES
        ),
    )


@cache
def _build_character_classes() -> np.ndarray:
    """Map each code point to its character class. Uses the ``tokenizers`` library because Unicode versions differ."""
    all_chars = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, pattern in _CHAR_CLASS_PATTERNS.items():
        class_chars = Replace(Regex(f"[^{pattern}]+"), "").normalize_str(all_chars)
        classes[np.frombuffer(class_chars.encode("utf-32-le"), np.int32)] = class_id
    return classes
