"""Byte-pair encoding (BPE) using a SentencePiece vocabulary with byte fallback.

Text starts as a sequence of characters. Each adjacent pair that forms a vocabulary piece enters a priority queue,
ordered by piece score and then by position. The top pair is merged and any new pairs are enqueued, until the queue
is empty.

A merge cannot span two characters that are never adjacent in any piece. Text is split at these boundaries into
chunks, roughly words, and each distinct chunk in a batch is encoded once.
"""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.arrays import HashIndex, counts_to_offsets, concat_ranges, mix64
from tillhouse.llm.texts import get_string_buffers

_NO_PIECE = -1
# Chunks up to this length are merged in a vectorised batch; longer chunks each use a heap.
_SHORT_CHUNK = 32


class BpeEncoder:
    """A BPE encoder with precomputed lookup tables for one vocabulary."""

    def __init__(self, model: SentencePieceProcessor):
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self._byte_ids)):
            raise ValueError("The vocabulary must have byte fallback.")

        self._scores = np.array([*map(model.get_score, piece_ids), -np.inf], np.float32)
        self._merges = {
            (vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = HashIndex(_pair_keys(*np.array(list(self._merges)).T))
        self._merged = np.array([*self._merges.values(), _NO_PIECE], np.int32)

        # In tables indexed by code point, the last entry is a sentinel for all code points above the vocabulary's range.
        self._character_ids = np.full(ord(max("".join(vocab))) + 2, _NO_PIECE, np.int32)
        for character in (piece for piece in vocab if len(piece) == 1):
            self._character_ids[ord(character)] = vocab[character]
        bigrams = {pair for piece in vocab for pair in pairwise(map(ord, piece))}
        alphabet, alphabet_indices = np.unique(list(bigrams), return_inverse=True)
        self._letters = np.zeros(len(self._character_ids), np.int32)
        self._letters[alphabet] = np.arange(len(alphabet)) + 1
        self._apart = np.ones((len(alphabet) + 1,) * 2, bool)
        self._apart[tuple(alphabet_indices.reshape(-1, 2).T + 1)] = False

    def encode(self, normalised_texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised texts into a flat array of token ids and per-text offsets."""
        text_offsets = counts_to_offsets(
            np.array([len(text) for text in normalised_texts], np.int64)
        )
        code_points = np.frombuffer(
            "".join(normalised_texts).encode("utf-32-le"), "<i4"
        )
        alphabet_indices = self._letters.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._apart.take(
            alphabet_indices[:-1] * len(self._apart) + alphabet_indices[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = [
            None,
            pa.py_buffer(boundaries * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unique_chunks, offsets = get_string_buffers(chunks.dictionary)
        ids, starts, counts = self._encode_chunks(
            unique_chunks.view("<i4"), offsets // code_points.itemsize
        )
        starts = starts[chunks.indices.to_numpy()]
        counts = counts[chunks.indices.to_numpy()]
        return (
            ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_chunks(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return an array of token ids, along with each chunk's start offset and token count."""
        symbols = self._character_ids.take(code_points, mode="clip")
        starts = offsets[:-1]
        counts = np.diff(offsets)
        needs_fallback = (counts > _SHORT_CHUNK) | (symbols[starts] == _NO_PIECE)
        fallback_ids = [
            self._encode_one(code_points[start:end])
            for start, end in zip(starts[needs_fallback], offsets[1:][needs_fallback])
        ]
        counts = self._merge_side_by_side(
            symbols, starts, np.where(needs_fallback, 0, counts)
        )
        counts[needs_fallback] = [len(ids) for ids in fallback_ids]
        starts[needs_fallback] = (
            len(symbols) + counts_to_offsets(counts[needs_fallback])[:-1]
        )
        return np.concatenate([symbols, *fallback_ids]), starts, counts

    def _encode_one(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._character_ids.take(code_points, mode="clip").tolist()
        if symbols[0] == _NO_PIECE:
            return np.array(
                [
                    self._byte_ids[byte]
                    for byte in "".join(map(chr, code_points)).encode()
                ],
                np.int32,
            )

        symbols.append(_NO_PIECE)
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        heap = []

        def enqueue_pair(left: int, right: int) -> None:
            if (
                piece_id := self._merges.get((symbols[left], symbols[right]))
            ) is not None:
                heapq.heappush(heap, (-self._scores.item(piece_id), left, piece_id))

        for i in range(len(code_points)):
            enqueue_pair(i, i + 1)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            right = next_index[left]
            if self._merges.get((symbols[left], symbols[right])) == piece_id:
                symbols[left], symbols[right] = piece_id, _NO_PIECE
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_pair(prev_index[left], left)
                enqueue_pair(left, next_index[left])
        return np.array([symbol for symbol in symbols if symbol != _NO_PIECE], np.int32)

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Overwrite the start of each chunk in ``symbols`` with its token ids, and return the token counts.

        Chunks with ``width`` symbols remaining form the rows of one array. Each row either applies its best merge
        and moves on to the batch of width ``width - 1``, or finishes because no merge is left.
        """
        counts = lengths.copy()
        chunk_indices = np.zeros(0, np.int64)
        rows = np.zeros((0, _SHORT_CHUNK), np.int32)
        candidates = np.zeros((0, _SHORT_CHUNK), np.int32)
        for width in range(_SHORT_CHUNK, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_rows = symbols[starts[new_indices, None] + np.arange(width)]
            new_candidates = np.full_like(new_rows, _NO_PIECE)
            new_candidates[:, :-1] = self._pieces_of(new_rows[:, :-1], new_rows[:, 1:])
            chunk_indices = np.append(chunk_indices, new_indices)
            rows = np.vstack([rows, new_rows])
            candidates = np.vstack([candidates, new_candidates])

            best_positions = (
                self._scores.take(candidates).argmax(axis=1)
                + np.arange(len(rows)) * width
            )
            done = candidates.take(best_positions) == _NO_PIECE
            (
                symbols[starts[chunk_indices[done], None] + np.arange(width)],
                counts[chunk_indices[done]],
            ) = (rows[done], width)
            chunk_indices = chunk_indices[~done]
            best_positions = best_positions[~done]
            rows.put(best_positions, candidates.take(best_positions))
            keep_mask = np.repeat(~done, width)
            keep_mask[best_positions + 1] = False
            rows = rows.ravel()[keep_mask]
            candidates = candidates.ravel()[keep_mask]

            column = best_positions % width
            merged_positions = np.arange(len(chunk_indices)) * (width - 1) + column
            candidates[merged_positions] = _NO_PIECE
            stale_positions = np.append(
                merged_positions[column > 0] - 1, merged_positions[column < width - 2]
            )
            candidates[stale_positions] = self._pieces_of(
                rows[stale_positions], rows[stale_positions + 1]
            )
            rows = rows.reshape(len(chunk_indices), width - 1)
            candidates = candidates.reshape(len(chunk_indices), width - 1)
        return counts

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.find(_pair_keys(left, right).ravel())].reshape(
            left.shape
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64((left.astype(np.int64) << 32 | right).view(np.uint64))
