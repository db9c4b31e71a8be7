"""Repetition-based text quality rules, computed with a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_in_rows,
    offsets_to_row_indices,
    reduce_rows,
    to_list_array,
)
from tillhouse.llm.batches import Fields, add_text_features
from tillhouse.llm.suffix_arrays import repeat_coverage_mask, longest_repeat_lengths
from tillhouse.llm.texts import Spans, TextBuffer

_IS_SYMBOL = bytes(chr(byte) in "#*$%&|<>" for byte in range(256))
_OUTPUT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, covered_fraction double, longest_repeat long, repeats array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. Lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated
    n-grams of length ``window_words``. In addition, maximal repeats of length ``min_repeat`` or more may cover at
    most ``max_covered_fraction`` of the word characters, and no repeat may be longer than ``max_repeat``.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_repeat: int = 5
    max_covered_fraction: float = 0.3
    max_repeat: int = 200


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Append repetition metrics and pass/fail flags computed over the full ``text`` of each row.

    - ``n_words``, ``word_chars``: the number of words (split on ASCII whitespace) and their total code points.
    - ``n_symbols``: the number of characters in the set ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeated n-grams, including the first occurrence.
    - ``base_failed``, ``kept``: whether any base rule failed, and whether all rules passed.
    - ``covered_fraction``, ``longest_repeat``: see ``RepetitionRules``.
    - ``repeats``: the union of the maximal repeats, as zero-based code point ranges.

    Words are matched exactly, occurrences may overlap, and a text exactly at a threshold passes. Rows are evaluated
    independently, so duplicates get the same result. A null or empty text gets 0 for every metric and fails.
    Existing columns with these names are overwritten; other columns pass through.
    """
    return add_text_features(documents, partial(measure, rules=rules), _OUTPUT_SCHEMA)


def measure(strings: pa.Array, rules: RepetitionRules) -> Fields:
    texts = TextBuffer(strings)
    words = texts.words()
    sum_per_text = partial(reduce_rows, np.add, offsets=words.offsets)
    # Salt word hashes with the row index so that one suffix array for the batch only finds repeats within a text.
    repeat_lengths = longest_repeat_lengths(
        texts.hashes(words)
        + offsets_to_row_indices(words.offsets).view(np.uint64) * GOLDEN_GAMMA
    )
    in_repeat = repeat_coverage_mask(repeat_lengths, rules.min_repeat)
    starts, ends = texts.code_points(words)

    n_words = np.diff(words.offsets)
    word_chars = sum_per_text(ends - starts)
    n_repeat_words = sum_per_text(
        repeat_coverage_mask(repeat_lengths, rules.window_words)
    )
    covered_fraction = sum_per_text((ends - starts) * in_repeat) / np.maximum(
        word_chars, 1
    )
    longest_repeat = reduce_rows(np.maximum, repeat_lengths, words.offsets)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(texts.translate(_IS_SYMBOL).view(bool)), texts.offsets
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (covered_fraction <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat),
        "covered_fraction": covered_fraction,
        "longest_repeat": longest_repeat,
        "repeats": _marked_word_ranges(in_repeat, starts, ends, words.offsets),
    }


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.lines()
    non_blank = np.flatnonzero(
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    )
    offsets = np.searchsorted(non_blank, lines.offsets)
    return np.diff(offsets) - np.diff(
        distinct_in_rows(texts.hashes(lines)[non_blank], offsets)[1]
    )


def _marked_word_ranges(
    mask: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Merge consecutive words selected by ``mask`` into a list of ranges for each text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    first_words = np.flatnonzero(mask & ~continues_run[:-1])
    last_words = np.flatnonzero(mask & ~continues_run[1:])
    ranges = pa.StructArray.from_arrays(
        [starts[first_words], ends[last_words]], ["start", "end"]
    )
    return to_list_array(ranges, np.searchsorted(first_words, offsets))
