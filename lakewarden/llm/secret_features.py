"""Features for the secret tagger: token shape, neighbouring tokens and document context.

A token is an alphanumeric run, so a key such as ``ab_12-Cd`` is several tokens with separators.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lakewarden.llm.arrays import lengths_to_offsets, segment_sums
from lakewarden.llm.words import ALPHANUMERIC, TokenizedTexts, build_byte_mask

# Keywords that precede a secret, known secret prefixes, and keywords that signal a false positive.
CUE_WORDS = """
password passwd pwd pass passphrase secret token key apikey api auth authorization credential
credentials bearer basic private access client session signature is
ghp gho ghs github pat glpat xoxb xoxp sk rk live test npm pypi hf
begin end id uuid version user name host url http https www com path file commit
""".split()

_CHARACTER_KINDS = (r"[a-z]", r"[A-Z]", r"[0-9]", r"[\x80-\xFF]", r"[g-zG-Z]")
_GAP_KINDS = (
    *(r"[ \t]", r"[\r\n]", r"=", r":", r"[\"'`]", r"[_-]", r"[+/]", r"[.]", r"@"),
    r"[^\w\s=:\"'`+/.@\x80-\xFF-]",
)
_SPACE = 0b11
_LINE_BREAK = 0b10
_ASSIGNMENT = 0b1100
_LENGTH_CLASS = np.digitize(
    np.arange(65), [2, 3, 4, 5, 7, 9, 12, 16, 20, 24, 32, 40, 64]
)
_SWITCH_CLASS = np.digitize(np.arange(13), [1, 2, 3, 4, 6, 12])
_N_KINDS = 1 << len(_CHARACTER_KINDS)
_N_GAPS = 1 << len(_GAP_KINDS)
_N_LENGTHS = _LENGTH_CLASS[-1] + 1
_N_SWITCHES = _SWITCH_CLASS[-1] + 1
_N_CUES = len(CUE_WORDS) + 1
_CUE_OFFSETS = (-3, -2, -1, 0, 1)
_TEMPLATE_OFFSETS = lengths_to_offsets(
    [
        _N_LENGTHS * _N_KINDS,
        8 * _N_SWITCHES,
        *[_N_GAPS, 2 * _N_SWITCHES * _N_LENGTHS] * 2,
        *[_N_CUES] * len(_CUE_OFFSETS),
        _N_CUES * 4,
    ]
)
N_FEATURES = int(_TEMPLATE_OFFSETS[-1])

_CUE_HASHES = pd.Index(TokenizedTexts(pa.array(CUE_WORDS)).hashes)
_KIND_BITS, _GAP_BITS = (
    sum(
        build_byte_mask(pattern).astype(np.uint16) << bit
        for bit, pattern in enumerate(patterns)
    )
    for patterns in (_CHARACTER_KINDS, _GAP_KINDS)
)


def extract_token_features(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the tokens and a feature ID matrix of shape ``(n_templates, n_tokens)``."""
    tokens = TokenizedTexts(texts, ALPHANUMERIC)
    cue_ids = (
        _CUE_HASHES.get_indexer(
            TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC).hashes
        )
        + 1
    )

    def get_neighbour(
        values: np.ndarray, offset: int, fill_value: int = 0
    ) -> np.ndarray:
        same_text = np.roll(tokens.owners, -offset) == tokens.owners
        same_text[slice(-offset, None) if offset > 0 else slice(-offset)] = False
        return np.where(same_text, np.roll(values, -offset), fill_value)

    char_classes = tokens.map_bytes(_KIND_BITS.astype(np.uint8))
    alnum_bits = char_classes & 0b111
    is_switch = np.append(
        False,
        (alnum_bits[1:] != alnum_bits[:-1]) & (alnum_bits[1:] * alnum_bits[:-1] > 0),
    )
    switch_bins = _SWITCH_CLASS.take(
        np.add.reduceat(is_switch, tokens.starts, dtype=int), mode="clip"
    )
    length_bins = _LENGTH_CLASS.take(tokens.ends - tokens.starts, mode="clip")
    token_shapes = switch_bins * _N_LENGTHS + length_bins

    gap_bits = _GAP_BITS[np.frombuffer(tokens.data, np.uint8)]
    gaps = np.bitwise_or.reduceat(gap_bits, tokens.starts)
    gap_before = get_neighbour(gaps, -1, _LINE_BREAK)
    gap_after = get_neighbour(gap_before, 1, _LINE_BREAK)
    no_space_before = gap_before & _SPACE == 0
    no_space_after = gap_after & _SPACE == 0
    follows_assignment = gap_before & _ASSIGNMENT > 0

    # Document-level flags: many assignments, many mixed-class tokens, and a private key header.
    doc_flags = (
        (segment_sums(follows_assignment, tokens.bounds) * 10 > tokens.counts) * 4
        + (segment_sums(switch_bins > 1, tokens.bounds) * 4 > tokens.counts) * 2
        + (segment_sums(cue_ids == CUE_WORDS.index("private") + 1, tokens.bounds) > 0)
    )
    templates = (
        length_bins * _N_KINDS + np.bitwise_or.reduceat(char_classes, tokens.starts),
        doc_flags[tokens.owners] * _N_SWITCHES + switch_bins,
        gap_before,
        get_neighbour(token_shapes, -1) * 2 + no_space_before,
        gap_after,
        get_neighbour(token_shapes, 1) * 2 + no_space_after,
        *(get_neighbour(cue_ids, offset) for offset in _CUE_OFFSETS),
        get_neighbour(cue_ids, -1) * 4 + follows_assignment * 2 + no_space_before,
    )
    features = np.empty((len(templates), len(cue_ids)), np.int16)
    for row, values in enumerate(templates):
        features[row] = values + _TEMPLATE_OFFSETS[row]
    return tokens, features
