"""SentencePiece encoding (using a suffix array) and decoding.

The distinct words of a batch are concatenated and indexed. A binary search finds the occurrences of each piece, which
form the edges of a lattice; these are sorted by position and relaxed from left to right. A BPE model has no path scores
to maximise. Instead, a piece sequence is the BPE output if and only if every adjacent pair is compatible, meaning it
re-encodes to the same two pieces. So one edge into each position extends the encoding of the preceding text, and
relaxation keeps that edge.
"""

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from planara.kernels.arrays import make_list_array
from planara.llm.batches import (
    to_code_points,
    split_bytes,
    iter_slices_by_size,
    iter_text_slices,
    to_utf8_bytes,
    sanitize_text,
)
from planara.llm.columns import with_struct_fields, quote_identifier
from planara.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel, build_piece_model
from planara.llm.suffix_array import find_occurrences

_BATCH_BYTES = 2 << 20
_MAX_INDEXED_BYTES = 250_000
_DECODE_BATCH_PIECES = 1 << 18
# Number of slots in the pair compatibility cache; prime, so that all slots are used.
_PAIR_CACHE_SIZE = 2_000_003
# Whitespace, compatibility forms and unknown characters, which models with other settings encode differently.
_PROBE_TEXT = "  Two  spaces,\ta ﬁne Ａ\n\U0010fffd "
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@cache
def load_piece_model(path: str) -> PieceModel:
    """Load a BPE model that uses byte fallback and no text normalisation.

    Validates the model by encoding its own pieces and some edge-case characters, and raises ``ValueError`` if the ids
    differ from those of the ``sentencepiece`` library.
    """
    processor = SentencePieceProcessor(model_file=path)
    model = build_piece_model(processor)
    samples = [_PROBE_TEXT, *map(processor.id_to_piece, range(len(processor)))]
    if PieceEncoder(model).encode(pa.array(samples)).to_pylist() != processor.encode(
        samples, num_threads=1
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation"
        )
    return model


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Tokenize each full text into ``piece_ids``, without BOS or EOS tokens. Null or empty texts give an empty array."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(model)
        for texts in batches:
            yield from (
                encoder.encode(texts[chunk])
                for chunk in iter_text_slices(texts, _BATCH_BYTES)
            )

    return with_struct_fields(
        docs,
        F.struct(
            F.arrow_udf(encode, "array<int>")(sanitize_text(text)).alias("piece_ids")
        ),
    )


def decode_pieces(
    docs: DataFrame, model: PieceModel, ids: str = "piece_ids"
) -> DataFrame:
    """Add the ``decoded`` text of each id array. Text round-trips, except that a literal U+2581 becomes a space.

    A null array gives an empty string. Null and out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes
    as U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                _decode(id_lists[chunk].flatten(), sizes[chunk], model)
                for chunk in iter_slices_by_size(sizes, _DECODE_BATCH_PIECES)
            )

    decoded = F.arrow_udf(decode, "string")(
        F.col(quote_identifier(ids)).cast("array<int>")
    )
    return with_struct_fields(docs, F.struct(decoded.alias("decoded")))


class PieceEncoder:
    """Encodes batches of texts, caching piece pair compatibility in a fixed-size hash table."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._lengths = np.count_nonzero(model.spelling, axis=1).clip(1)
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.binary_replace_slice(normalized, 0, 0, " "),
        )
        data, offsets = to_utf8_bytes(prefixed)
        is_space = data == ord(" ")
        words, text_offsets = split_bytes(
            data, offsets, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
        )
        chunks = iter_text_slices(words.dictionary, _MAX_INDEXED_BYTES)
        encoded = pa.concat_arrays(
            [self._encode_words(words.dictionary[chunk]) for chunk in chunks]
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        model, (code_points, boundaries) = self._model, to_code_points(words)
        text = code_points + 1
        text[boundaries] = 0
        last_piece = self._relax(text, boundaries)
        is_end = np.zeros(len(text), bool)
        positions = boundaries[1:]
        while len(positions := positions[text[positions - 1] > 0]):
            is_end[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
        ends = np.flatnonzero(is_end)

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        is_unknown = last_piece[ends] == model.unknown
        fallback_bytes = [
            chr(code_point).encode()
            for code_point in code_points[ends[is_unknown] - 1].tolist()
        ]
        repeats = np.ones(len(ends), np.int64)
        repeats[is_unknown] = list(map(len, fallback_bytes))
        ends = np.repeat(ends, repeats)
        ids = last_piece[ends]
        ids[ids == model.unknown] = model.byte_pieces[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return make_list_array(
            pa.array(ids), np.searchsorted(boundaries, ends) - 1, len(words)
        )

    def _relax(self, text: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the last piece in the encoding of the word prefix ending at each position, vectorised across words."""
        pieces, starts = find_occurrences(text, self._model.spelling)
        offsets = (
            np.arange(len(text) - 1) - np.repeat(boundaries[:-1], np.diff(boundaries))
        )[starts]
        order = np.argsort(
            offsets.astype(np.min_scalar_type(offsets.max(initial=0))), kind="stable"
        )
        last_piece = np.full(len(text), self._model.unknown, np.int32)
        for lo, hi in pairwise(np.unique(np.cumsum(np.bincount(offsets))).tolist()):
            piece = pieces[order[lo:hi]]
            start = starts[order[lo:hi]]
            is_compatible = self._stay_apart(last_piece[start], piece)
            piece = piece[is_compatible]
            last_piece[start[is_compatible] + self._lengths[piece]] = piece
        return last_piece

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._model.pair_key(left, right)
        entries = self._verdicts[keys % _PAIR_CACHE_SIZE]
        if len(cache_misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._model.stay_apart(
                *np.divmod(new_keys, len(self._lengths))
            )
            self._verdicts[new_keys % _PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1


def _decode(ids: pa.Array, sizes: np.ndarray, model: PieceModel) -> pa.Array:
    ids = ids.fill_null(model.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surface)), ids, model.unknown)
    # A piece that decodes to an empty string still terminates a multi-byte UTF-8 sequence.
    after_empty = (
        np.flatnonzero((pc.binary_length(model.surface).to_numpy() == 0)[ids[:-1]]) + 1
    )
    ids[after_empty[np.isin(ids[after_empty], model.byte_pieces[0x80:0xC0])]] = (
        model.byte_pieces[0xFF]
    )
    surfaces = model.surface.take(ids)
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
    # Strip the word boundary marker that encoding prepended. It is in the first non-empty piece.
    non_empty = np.flatnonzero(pc.binary_length(surfaces).to_numpy())
    has_marker = np.append(model.starts_word[ids[non_empty]], False)[
        np.searchsorted(non_empty, offsets[:-1])
    ]
    return pa.array(
        [
            _decode_utf8(data[start:])
            for data, start in zip(joined.to_pylist(), has_marker.tolist())
        ],
        pa.string(),
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
