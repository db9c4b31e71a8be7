"""Detect licence notices using conditional compression.

1. Find candidate blocks: spans of text where word trigrams from the templates (cues) occur close together.
2. Compress each block with each template as a raw zstandard dictionary, and rank the templates by bytes saved.
3. Align the top-ranked templates with the block, and use the word-level diff to decide whether a match is confirmed.
4. Recursively search the rest of the block before and after the matched notice.

Matching ignores case, punctuation, comment markers and line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import HashIndex, ngram_hashes, reduce_rows
from tillhouse.llm.batches import Fields, add_text_features
from tillhouse.llm.license_templates import (
    DECISIVE_WORDS,
    NEGATIONS,
    TEMPLATES,
    LicenseTemplate,
)
from tillhouse.llm.texts import Spans, TextBuffer

_CUE_NGRAM_SIZE = 3
# The longest insertion allowed within a notice, and the context included on each side of a block's cues, in words.
_MAX_GAP_WORDS = 25
_MARGIN_WORDS = 4
# Thresholds relative to a template: minimum cue hits for a block, minimum compression gain for a candidate,
# minimum matched words for a notice, and maximum changed words for a confirmed notice.
_MIN_CUE_RATIO = 0.25
_MIN_COMPRESSION_GAIN = 0.4
_MIN_MATCH_RATIO = 0.7
_MAX_CHANGE_RATIO = 0.1
_MIN_TOLERANCE_WORDS = 3
_MAX_CANDIDATES = 6
_COMPRESSION_LEVEL = 15
_BLOCK_CACHE_SIZE = 4096

_OUTPUT_SCHEMA = """
    licenses array<string>,
    notices array<struct<
        license: string, start: long, end: long, saved_bytes: long, confirmed: boolean,
        differences: array<struct<expected: string, found: string>>
    >>
"""

Words = tuple[str, ...]


class LicenseNotice(NamedTuple):
    """A template match in a block. Positions are word offsets; ``agreement`` is matched words minus changed words."""

    start: int
    end: int
    license: str
    saved_bytes: int
    confirmed: bool
    differences: list[tuple[str, str]]
    agreement: int

    def moved(self, offset: int) -> LicenseNotice:
        return self._replace(start=self.start + offset, end=self.end + offset)


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each full ``text`` and add its sorted, confirmed ``licenses`` and all its ``notices`` in document order.

    Each notice has a ``license``, ``start`` and ``end`` as zero-based code point offsets, ``saved_bytes``, and its
    ``differences`` from the template. It is ``confirmed`` unless there are too many differences or they affect a
    version, a licence name or a word such as "not". Ties go to the first template listed. Rows are scanned
    independently, so duplicates get the same result, and null or empty text gives two empty lists. Existing
    ``licenses`` and ``notices`` columns are replaced; other columns pass through.
    """
    return add_text_features(documents, LicenseScanner(templates).scan, _OUTPUT_SCHEMA)


class LicenseScanner:
    """Matches text against licence templates, using a trigram index and a per-task cache of block results."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        texts, terms = _tokenize(pa.array([template.wording for template in templates]))
        if np.diff(terms.offsets).min() < _CUE_NGRAM_SIZE:
            raise ValueError(f"A template needs at least {_CUE_NGRAM_SIZE} words.")
        words = texts.strings(terms.starts, terms.ends)
        self._licenses = [template.license for template in templates]
        self._wordings = [
            tuple(words[start:end]) for start, end in pairwise(terms.offsets)
        ]
        self._longest_notice = 2 * max(map(len, self._wordings)) + _MAX_GAP_WORDS

        cue_hashes, offsets = ngram_hashes(
            texts.hashes(terms), terms.offsets, _CUE_NGRAM_SIZE
        )
        unique_hashes, cue_indices = np.unique(cue_hashes, return_inverse=True)
        self._cues = HashIndex(unique_hashes)
        self._cues_needed = np.full(len(unique_hashes), np.inf)
        np.minimum.at(
            self._cues_needed,
            cue_indices,
            np.repeat(np.diff(offsets) * _MIN_CUE_RATIO, np.diff(offsets)),
        )
        self._compressors = []
        self._own_savings = []
        self._known = {}

    def scan(self, strings: pa.Array) -> Fields:
        texts, terms = _tokenize(strings)
        matches = [
            (row, notice.moved(block_start))
            for row, block_start, block_end in self._blocks(texts, terms)
            for notice in self._search_long(
                tuple(
                    texts.strings(
                        terms.starts[block_start:block_end],
                        terms.ends[block_start:block_end],
                    )
                )
            )
        ]
        term_ranges = np.array(
            [(notice.start, notice.end - 1) for _, notice in matches], np.int64
        ).reshape(-1, 2)
        notices = [[] for _ in range(len(texts))]
        for (row, notice), start, end in zip(
            matches, *texts.code_points(terms.between(*term_ranges.T))
        ):
            notices[row].append(notice._asdict() | {"start": start, "end": end})
        licenses = [
            sorted({notice["license"] for notice in row_notices if notice["confirmed"]})
            for row_notices in notices
        ]
        return {"licenses": licenses, "notices": notices}

    def savings(self, block: Words) -> list[int]:
        """Return the bytes saved by using each template as the compression dictionary for the block."""
        if not self._compressors:
            # Compressors can't be serialised, so each task creates its own lazily.
            self._compressors = [
                _build_compressor(template_words)
                for template_words in [(), *self._wordings]
            ]
            self._own_savings = [
                self.savings(template_words)[i]
                for i, template_words in enumerate(self._wordings)
            ]
        baseline_size, *compressed_sizes = (
            len(compressor.compress(_as_bytes(block)))
            for compressor in self._compressors
        )
        return [baseline_size - size for size in compressed_sizes]

    def _blocks(
        self, texts: TextBuffer, terms: Spans
    ) -> Iterator[tuple[int, int, int]]:
        """Return the row index and term range of each candidate block."""
        trigrams, offsets = ngram_hashes(
            texts.hashes(terms), terms.offsets, _CUE_NGRAM_SIZE
        )
        cue_indices = self._cues.find(trigrams)
        hits = np.flatnonzero(cue_indices < len(self._cues_needed))
        rows = np.searchsorted(offsets, hits, "right") - 1
        positions = hits - offsets[rows] + terms.offsets[rows]
        is_block_start = (np.diff(rows, prepend=-1) > 0) | (
            np.diff(positions, prepend=0) > _MAX_GAP_WORDS + _CUE_NGRAM_SIZE
        )
        boundaries = np.append(np.flatnonzero(is_block_start), len(hits))
        has_enough_hits = np.diff(boundaries) >= reduce_rows(
            np.minimum, self._cues_needed[cue_indices[hits]], boundaries, np.float64
        )
        first_hits = boundaries[:-1][has_enough_hits]
        last_hits = boundaries[1:][has_enough_hits] - 1
        starts = np.maximum(
            positions[first_hits] - _MARGIN_WORDS, terms.offsets[rows[first_hits]]
        )
        ends = np.minimum(
            positions[last_hits] + _CUE_NGRAM_SIZE + _MARGIN_WORDS,
            terms.offsets[rows[first_hits] + 1],
        )
        return zip(rows[first_hits].tolist(), starts.tolist(), ends.tolist())

    def _search_long(self, block: Words) -> Iterator[LicenseNotice]:
        """Search a block of any length in overlapping windows, yielding notices that start in each one's first half."""
        start, stride = 0, self._longest_notice
        while start < len(block):
            notices = [
                notice
                for notice in self._search(block[start : start + 2 * stride])
                if notice.start < stride
            ]
            yield from (notice.moved(start) for notice in notices)
            start += max([stride - _MARGIN_WORDS, *(notice.end for notice in notices)])

    def _search(self, block: Words) -> list[LicenseNotice]:
        if block not in self._known:
            notices = []
            if len(block) >= _CUE_NGRAM_SIZE and (best := self._best_notice(block)):
                trailing_notices = [
                    notice.moved(best.end) for notice in self._search(block[best.end :])
                ]
                notices = [*self._search(block[: best.start]), best, *trailing_notices]
            if len(self._known) >= _BLOCK_CACHE_SIZE:
                self._known.clear()
            self._known[block] = notices
        return self._known[block]

    def _best_notice(self, block: Words) -> LicenseNotice | None:
        saved_bytes = self.savings(block)
        candidates = [
            i
            for i, exact_match_savings in enumerate(self._own_savings)
            if saved_bytes[i] >= _MIN_COMPRESSION_GAIN * exact_match_savings
        ]
        ranked = sorted(candidates, key=lambda i: -saved_bytes[i])
        alignments = (
            _align_template(self._licenses[i], self._wordings[i], block, saved_bytes[i])
            for i in ranked
        )
        top_matches = islice(filter(None, alignments), _MAX_CANDIDATES)
        return max(
            top_matches,
            key=lambda notice: (notice.agreement, notice.confirmed),
            default=None,
        )


def _tokenize(strings: pa.Array) -> tuple[TextBuffer, Spans]:
    texts = TextBuffer(
        pc.replace_substring(pc.utf8_lower(strings), "licence", "license")
    )
    return texts, texts.terms()


def _as_bytes(words: Words) -> bytes:
    """Encode words as space-delimited bytes, padded so zstandard can match the last word even in a very short block."""
    return f" {' '.join(words)} ".encode() + bytes(range(16))


def _build_compressor(template_words: Words) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _as_bytes(template_words), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)


def _align_template(
    spdx_id: str, template_words: Words, block: Words, saved_bytes: int
) -> LicenseNotice | None:
    """Align a template with a block and return the notice, or None if too few template words match."""
    matches = _best_match_chain(template_words, block)
    n_matched = sum(match.size for match in matches)
    if n_matched < _MIN_MATCH_RATIO * len(template_words):
        return None

    start = matches[0].b
    end = matches[-1].b + matches[-1].size
    gaps = pairwise([Match(0, start, 0), *matches, Match(len(template_words), end, 0)])
    changes = [
        (
            template_words[prev.a + prev.size : curr.a],
            block[prev.b + prev.size : curr.b],
        )
        for prev, curr in gaps
    ]
    negations = tuple(
        word
        for word in block[max(start - _CUE_NGRAM_SIZE, 0) : start]
        if word in NEGATIONS
    )
    changes = [
        change
        for change in [
            ((), negations if template_words[0] == "under" else ()),
            *changes,
        ]
        if any(change)
    ]

    n_changed = sum(max(map(len, change)) for change in changes)
    within_tolerance = n_changed <= max(
        _MIN_TOLERANCE_WORDS, _MAX_CHANGE_RATIO * len(template_words)
    )
    preserves_meaning = all(
        DECISIVE_WORDS.isdisjoint(expected + found)
        and not any(map(str.isdigit, expected))
        for expected, found in changes
    )
    differences = [(" ".join(expected), " ".join(found)) for expected, found in changes]
    return LicenseNotice(
        start,
        end,
        spdx_id,
        saved_bytes,
        within_tolerance and preserves_meaning,
        differences,
        n_matched - n_changed,
    )


def _best_match_chain(template_words: Words, block: Words) -> list[Match]:
    """Split the matching runs into chains at long insertions and return the chain with the most matched words."""
    chains, prev_end = [[]], 0
    for match in SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks()[:-1]:
        if match.b - prev_end > min(_MAX_GAP_WORDS, len(template_words)):
            chains.append([])
        chains[-1].append(match)
        prev_end = match.b + match.size
    return max(chains, key=lambda chain: sum(match.size for match in chain))
