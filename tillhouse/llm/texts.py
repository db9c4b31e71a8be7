"""Vectorised tokenisation and hashing with NumPy, over a batch of texts stored in one byte buffer.

A text can be split in three ways:

- *words* are delimited by ASCII whitespace;
- *tokens* are alphanumeric runs, and runs of punctuation and symbols;
- *terms* are alphanumeric runs only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, concat_ranges, mix64

_SPACE, _LETTER, _SIGN = 0, 1, 2
_WORD_KINDS = bytes(
    _SPACE if bytes([byte]).isspace() else _LETTER for byte in range(256)
)
_TOKEN_KINDS = bytes(
    _SIGN if kind and byte < 128 and not chr(byte).isalnum() else kind
    for byte, kind in enumerate(_WORD_KINDS)
)
# Inclusive code point ranges of the punctuation and symbol blocks: Latin-1, general, CJK, and emoji.
_SYMBOL_RANGES = ((0x80, 0xBF), (0x2000, 0x2BFF), (0x3000, 0x303F), (0x1F000, 0x1FFFF))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges in the buffer. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def between(self, first_indices: np.ndarray, last_indices: np.ndarray) -> Spans:
        """Merge each inclusive range of span indices into one span. Ranges must be sorted and must not cross texts."""
        return Spans(
            self.starts[first_indices],
            self.ends[last_indices],
            np.searchsorted(first_indices, self.offsets),
        )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of an Arrow string array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TextBuffer:
    """A buffer of UTF-8 texts, each newline-terminated so that words and lines never cross text boundaries."""

    def __init__(self, strings: pa.Array):
        data, self.offsets = get_string_buffers(
            pc.binary_join_element_wise(strings.cast(pa.string()), "", "\n")
        )
        self._padded = data.tobytes() + b" " * 8
        self._eights = np.ndarray(len(data) + 1, "<u8", self._padded, strides=(1,))
        self.data = np.frombuffer(self._padded, np.uint8, len(data))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> Spans:
        return self._runs(self.translate(_WORD_KINDS))

    def tokens(self) -> Spans:
        return self._runs(self._token_kinds())

    def terms(self) -> Spans:
        return self._runs(self._token_kinds() == _LETTER)

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.append(0, ends + 1)[:-1]
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def translate(self, table: bytes) -> np.ndarray:
        """Map every byte through a 256-entry lookup table."""
        return np.frombuffer(self._padded.translate(table), np.uint8, len(self.data))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        lengths = spans.ends - spans.starts
        hashes = mix64(
            self._read(spans.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        chunks = self._read(
            spans.starts[span_ids] + chunk_offsets, lengths[span_ids] - chunk_offsets
        )
        chunks = mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(chunks, counts_to_offsets(n_tail_chunks)[:-1])
        )
        return hashes

    def strings(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        return [
            self._padded[start:end].decode()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def code_points(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Convert span starts and ends from byte offsets to code point offsets within each text."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts, ends, text_starts = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (spans.starts, spans.ends, self.offsets)
        )
        text_starts = np.repeat(text_starts[:-1], np.diff(spans.offsets))
        return starts - text_starts, ends - text_starts

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def _token_kinds(self) -> np.ndarray:
        kinds = self.translate(_TOKEN_KINDS).copy()
        multibyte_starts = np.flatnonzero(self.data >= 0xC2)
        prefixes = (
            self.data[multibyte_starts].astype(np.int32) << 8
            | self.data[multibyte_starts + 1]
        )
        for block in _SYMBOL_RANGES:
            low, high = (
                int.from_bytes(chr(code_point).encode()[:2], "big")
                for code_point in block
            )
            symbol_starts = multibyte_starts[(low <= prefixes) & (prefixes <= high)]
            kinds[symbol_starts[:, None] + np.arange(len(chr(block[0]).encode()))] = (
                _SIGN
            )
        return kinds

    def _runs(self, kinds: np.ndarray) -> Spans:
        boundaries = np.flatnonzero(
            kinds != np.append(kinds.dtype.type(_SPACE), kinds[:-1])
        )
        non_space_runs = np.flatnonzero(kinds[boundaries] != _SPACE)
        starts = boundaries[non_space_runs]
        return Spans(
            starts,
            boundaries[non_space_runs + 1],
            np.searchsorted(starts, self.offsets),
        )
