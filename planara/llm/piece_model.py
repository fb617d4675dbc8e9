"""Array representation of a SentencePiece BPE vocabulary, with a compatibility check for adjacent pieces."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from planara.llm.merging import iter_bpe_merges

WORD_BOUNDARY_MARKER = "▁"

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary arrays indexed by piece id. The word boundary marker is stored as a space."""

    # Code points (offset by 1) of each piece reachable by merging, zero-padded.
    spelling: np.ndarray
    # For each merge that builds a piece from its characters: the rank, and the first and last subpiece before it.
    merge_rank: np.ndarray
    first_part: np.ndarray
    last_part: np.ndarray
    # Sorted keys of the mergeable piece pairs, and their merge ranks.
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    byte_pieces: np.ndarray
    unknown: int
    # The decoded bytes of each piece, and whether it starts with the word boundary marker.
    surface: pa.Array
    starts_word: np.ndarray

    def pair_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.spelling) + right

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible, i.e. BPE-encoding its concatenation yields the same two pieces.

        Replays the merges of both pieces in rank order, stopping if a merge across their boundary would come first.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pair_indices):
            keys = self.pair_key(
                self.last_part[left, left_step], self.first_part[right, right_step]
            )
            positions = np.searchsorted(self.pair_keys[:-1], keys)
            cross_rank = np.where(
                self.pair_keys[positions] == keys,
                self.pair_ranks[positions],
                _NO_MERGE_RANK,
            )
            left_rank = self.merge_rank[left, left_step]
            right_rank = self.merge_rank[right, right_step]
            merges_across = (cross_rank < left_rank) & (cross_rank <= right_rank)
            is_compatible[pair_indices[merges_across]] = False
            is_active, left_first = (
                ~merges_across & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK),
                left_rank <= right_rank,
            )
            state = (
                pair_indices,
                left,
                right,
                left_step + left_first,
                right_step + ~left_first,
            )
            pair_indices, left, right, left_step, right_step = (
                values[is_active] for values in state
            )
        return is_compatible


def build_piece_model(processor: SentencePieceProcessor) -> PieceModel:
    """Build the vocabulary arrays for a model with byte fallback. Higher-scoring pieces are merged first."""
    n_pieces = len(processor)
    byte_pieces = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(n_pieces)
        if not any(check(piece_id) for check in special_checks)
    ]
    vocab = {
        processor.id_to_piece(piece_id).replace(WORD_BOUNDARY_MARKER, " "): piece_id
        for piece_id in normal_ids
    }
    rank_by_id = np.unique(
        [-processor.get_score(piece_id) for piece_id in range(n_pieces)],
        return_inverse=True,
    )[1].tolist()
    splits = ((piece[:i], piece[i:]) for piece in vocab for i in range(1, len(piece)))
    ranks = {
        (left, right): rank_by_id[vocab[left + right]]
        for left, right in splits
        if left in vocab and right in vocab
    }

    spelling, first_part, last_part = np.zeros(
        (3, n_pieces, max(map(len, vocab))), np.int32
    )
    first_part[:, 0] = last_part[:, 0] = np.arange(n_pieces)
    merge_rank = np.full(spelling.shape, _NO_MERGE_RANK, np.int32)
    for piece, piece_id in vocab.items():
        merges = list(iter_bpe_merges(piece, ranks))
        if len(merges) == len(piece) - 1:
            prefix_ids = [vocab[piece[0]]]
            suffix_ids = [vocab[piece[-1]]]
            for _, start, end in merges:
                prefix_ids.append(vocab[piece[:end]] if start == 0 else prefix_ids[-1])
                suffix_ids.append(
                    vocab[piece[start:]] if end == len(piece) else suffix_ids[-1]
                )
            spelling[piece_id, : len(piece)] = [ord(char) + 1 for char in piece]
            first_part[piece_id, : len(piece)], last_part[piece_id, : len(piece)] = (
                prefix_ids,
                suffix_ids,
            )
            merge_rank[piece_id, : len(merges)] = [rank for rank, _, _ in merges]

    pairs = np.array(
        sorted(
            (vocab[left] * n_pieces + vocab[right], rank)
            for (left, right), rank in ranks.items()
        )
    )
    surface = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
    starts_word = np.array(
        [surface.get(piece_id, b"").startswith(b" ") for piece_id in range(n_pieces)]
    )
    surface |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)}
    surface[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    return PieceModel(
        spelling=spelling,
        merge_rank=merge_rank,
        first_part=first_part,
        last_part=last_part,
        pair_keys=pairs[:, 0].copy(),
        pair_ranks=pairs[:, 1].copy(),
        byte_pieces=np.array(byte_pieces, np.int32),
        unknown=processor.unk_id(),
        surface=pa.array([surface.get(piece_id, b"") for piece_id in range(n_pieces)]),
        starts_word=starts_word,
    )
