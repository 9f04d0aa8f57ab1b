"""Text quality signals: counts of words, symbols, capitals, and repeated lines and phrases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakewarden.llm.arrays import (
    lengths_to_segment_ids,
    flag_segment_duplicates,
    concat_ranges,
    segment_sums,
)
from lakewarden.llm.frames import with_text_metrics
from lakewarden.llm.words import TokenizedTexts

# Character count signals. Each character is classified by its leading UTF-8 byte.
_CHARACTER_COUNT_PATTERNS = {
    "word_chars": r"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": r"[#*$%&|<>]",
    "n_letters": r"[A-Za-z\xC0-\xFF]",
    "n_capitals": r"[A-Z]",
}
_WORD_AND_LINE_COUNTS = (
    *(
        "n_words",
        "n_plain_words",
        "n_sentence_ends",
        "n_short_words",
        "n_distinct_words",
    ),
    *("n_repeat_words", "n_lines", "n_dup_lines"),
)
_REPEAT_WINDOW = 3


def with_text_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add quality signals computed over each full text, tokenized on ASCII whitespace.

    - ``n_words`` and ``n_distinct_words``: total and distinct word counts.
    - ``word_chars``: code points in words, including ``n_symbols`` (``#*$%&|<>``),
      ``n_capitals`` (A to Z) and ``n_letters`` (ASCII letters and all non-ASCII characters).
    - ``n_plain_words``: words ending in a letter, of which ``n_short_words`` are at most 3 bytes.
    - ``n_sentence_ends``: words ending in a full stop, question mark or exclamation mark.
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    - ``n_lines``: non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.

    All counts are 0 for null or blank text, and there is no length limit. Duplicate rows are kept,
    and empty input gives empty output. Existing columns with the same names are replaced.
    """
    schema = ", ".join(
        f"{name} bigint"
        for name in (*_WORD_AND_LINE_COUNTS, *_CHARACTER_COUNT_PATTERNS)
    )
    return with_text_metrics(docs, text_column, _compute_signals, schema)


def flag_repeated_phrases(words: TokenizedTexts) -> np.ndarray:
    """Flag each word that is part of a trigram occurring more than once in its text."""
    shingles, counts = words.shingles(_REPEAT_WINDOW)
    is_repeated, _ = flag_segment_duplicates(shingles, lengths_to_segment_ids(counts))
    phrase_starts = concat_ranges(words.bounds[:-1], counts)[is_repeated]
    flags = np.zeros(len(words.starts), bool)
    for shift in range(_REPEAT_WINDOW):
        flags[phrase_starts + shift] = True
    return flags


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    ends_in_letter = words.flag_bytes(r"[A-Za-z\x80-\xFF]")[words.ends - 1]
    flags = {
        "n_plain_words": ends_in_letter,
        "n_sentence_ends": words.flag_bytes(r"[.?!]")[words.ends - 1],
        "n_short_words": ends_in_letter & (words.ends - words.starts <= 3),
        "n_distinct_words": ~flag_segment_duplicates(words.hashes, words.owners)[1],
        "n_repeat_words": flag_repeated_phrases(words),
    }
    return {
        "n_words": words.counts,
        **{name: segment_sums(mask, words.bounds) for name, mask in flags.items()},
        **{
            name: words.count_bytes(pattern)
            for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
        },
        **_count_lines(words),
    }


def _count_lines(words: TokenizedTexts) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.flag_bytes(r"\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(words.starts.searchsorted(ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    bounds = starts.searchsorted(words.text_bounds)
    _, is_duplicate = flag_segment_duplicates(
        words.hash_spans(starts, ends), lengths_to_segment_ids(np.diff(bounds))
    )
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": segment_sums(is_duplicate, bounds),
    }
