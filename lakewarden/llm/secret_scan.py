"""Credential detection using high-precision regexes and a trained sequence tagger.

The tagger is a linear-chain conditional random field over token shape, neighbouring tokens and
document context. It detects secrets the regexes miss, such as bearer tokens, passwords in URLs, key
blocks and tokens from unknown vendors, while ignoring identifiers, dates and numbers.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm import crf
from lakewarden.llm.frames import (
    hash_sample,
    compute_text_metrics,
    sanitize_text,
    with_text_metrics,
)
from lakewarden.llm.secret_examples import generate_labelled_example
from lakewarden.llm.secret_features import N_FEATURES, extract_token_features

# Maps each kind to a regex that captures the secret, and the secret's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

Span = tuple[str, int, int]
_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"
_EXCERPT_CHARS = 200


def fit_secret_tagger(
    docs: DataFrame, n_examples: int = 4_000, seed: int = 0, text_column: str = "text"
) -> crf.CrfTagger:
    """Train on ``n_examples`` short excerpts of ``docs`` injected with synthetic credentials.

    Regex matches in an excerpt are also labelled as secrets. The sample is deterministic and padded
    with filler text if it is too small, so training works even on an empty DataFrame.
    """
    text, text_hash = F.col("text"), F.xxhash64(F.lit(seed), "text")
    start = (
        F.pmod(text_hash, F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpts = docs.select(sanitize_text(text_column).alias("text")).select(
        text_hash.alias("draw"),
        F.substring(text, start, _EXCERPT_CHARS).alias("excerpt"),
    )
    sample = hash_sample(excerpts, F.col("draw"), n_examples, docs.count()).collect()
    unique_excerpts = dict.fromkeys(row.excerpt for row in sample)
    rng = random.Random(seed)
    examples = [
        generate_labelled_example(text, rng)
        for text, _ in zip_longest(unique_excerpts, range(n_examples))
    ]

    tokens, features = extract_token_features(pa.array([text for text, _ in examples]))
    starts, ends = map(tokens.code_point_offsets, (tokens.starts, tokens.ends))
    tags = np.full(len(starts), crf.OUTSIDE)
    for (text, injected_spans), low, high in zip(
        examples, tokens.bounds, tokens.bounds[1:]
    ):
        for start, end in [
            span[1:] for span in _find_pattern_spans(text)
        ] + injected_spans:
            first_token = low + ends[low:high].searchsorted(start, "right")
            span_tags = tags[first_token : low + starts[low:high].searchsorted(end)]
            span_tags[:1], span_tags[1:] = crf.BEGIN, crf.INSIDE
    return crf.fit_tagger(features, tokens.counts, tags, N_FEATURES, seed)


def scan_secrets(
    docs: DataFrame,
    tagger: crf.CrfTagger,
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each secret in the text.

    Offsets are in code points and the end is exclusive. Spans are sorted by start, then in
    ``KINDS`` order. Each regex yields its leftmost non-overlapping matches, excluding those below
    the minimum length. An assignment's span covers its value or, with ``whole_matches``, runs from
    the keyword to the end of the value. Tagger spans are added unless contained in a regex span.

    Very long texts are decoded as a single sequence, and null or empty texts have no spans. Rows
    are scanned independently, so duplicates are preserved, IDs are ignored and empty input gives
    empty output. An existing ``spans`` column is overwritten.
    """
    scanner = _SecretScanner(tagger, whole_matches=whole_matches)
    return with_text_metrics(docs, text_column, scanner.scan, _SPANS_SCHEMA)


def redact_secrets(
    docs: DataFrame,
    tagger: crf.CrfTagger,
    mask: str = "[SECRET]",
    text_column: str = "text",
) -> DataFrame:
    """Replace :func:`scan_secrets` spans with ``mask``, merging overlaps and preserving nulls."""
    redacted = compute_text_metrics(
        docs, text_column, _SecretScanner(tagger, mask).redact, "text string"
    )
    return docs.withColumn(
        text_column, F.when(docs[text_column].isNotNull(), redacted["text"])
    )


def _find_pattern_spans(text: str, whole_matches: bool = False) -> list[Span]:
    return [
        (kind, *match.span(0 if whole_matches else 1))
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


@dataclass(frozen=True)
class _SecretScanner:
    tagger: crf.CrfTagger
    mask: str = ""
    whole_matches: bool = False

    def scan(self, texts: pa.Array) -> dict[str, list[list[Span]]]:
        spans = self._tagged_spans(texts)
        any_pattern = "|".join(pattern for pattern, _ in PATTERNS.values())
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, any_pattern)
        ).to_pylist():
            pattern_spans = _find_pattern_spans(
                texts[text_idx].as_py(), self.whole_matches
            )
            spans[text_idx] = _merge_spans(pattern_spans, spans[text_idx])
        return {"spans": spans}

    def redact(self, texts: pa.Array) -> dict[str, list[str]]:
        redacted = []
        for text, spans in zip(texts.to_pylist(), self.scan(texts)["spans"]):
            parts, cursor = [], 0
            for _, start, end in spans:
                if start >= cursor:
                    parts += [text[cursor:start], self.mask]
                cursor = max(cursor, end)
            redacted.append("".join([*parts, text[cursor:]]))
        return {"text": redacted}

    def _tagged_spans(self, texts: pa.Array) -> list[list[Span]]:
        tokens, features = extract_token_features(texts)
        tags = self.tagger.decode(features, tokens.counts)
        is_secret = tags != crf.OUTSIDE
        continues_span = np.zeros(len(tags) + 1, bool)
        continues_span[1:-1] = is_secret[:-1] & (tags[1:] == crf.INSIDE)
        continues_span[tokens.bounds] = False
        is_start = is_secret & ~continues_span[:-1]
        is_end = is_secret & ~continues_span[1:]
        starts, ends = map(
            tokens.code_point_offsets, (tokens.starts[is_start], tokens.ends[is_end])
        )
        spans = [[] for _ in range(len(texts))]
        for text_idx, start, end in zip(
            tokens.owners[is_start], starts.tolist(), ends.tolist()
        ):
            spans[text_idx].append((TAGGED, start, end))
        return spans


def _merge_spans(pattern_spans: list[Span], tagged_spans: list[Span]) -> list[Span]:
    merged, max_end = [], 0
    for kind, start, end in sorted(
        pattern_spans + tagged_spans, key=lambda span: span[1]
    ):
        if kind != TAGGED or end > max_end:
            merged.append((kind, start, end))
            max_end = max(max_end, end)
    return merged
