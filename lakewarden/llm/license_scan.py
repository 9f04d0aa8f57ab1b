"""Detect license statements in text and check them against a license policy.

A single Aho-Corasick automaton matches all notice phrases and SPDX tags in one pass over the
tokenized text, so matching ignores case, punctuation, comment markers and line breaks within a
notice. The expression following an SPDX tag is then parsed and evaluated against the policy.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.arrays import lengths_to_offsets
from lakewarden.llm.frames import with_text_metrics
from lakewarden.llm.license_expressions import LicenseTerms, evaluate_license_expression
from lakewarden.llm.words import ALPHANUMERIC, TokenizedTexts

# Maps each notice phrase, normalized to lowercase words, to its license label.
LICENSE_NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noderivs": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}
# Labels of licenses that require at most attribution.
PERMISSIVE_LICENSES = frozenset(
    {"mit", "apache", "bsd", "0bsd", "isc", "bsl", "zlib", "unlicense", "cc0", "cc-by"}
)
SPDX_TAG = "spdx license identifier"
UNREADABLE = "unreadable"

_FINDINGS_SCHEMA = (
    "n_words bigint, findings array<struct<phrase: string, word: bigint, labels: array<string>,"
    " expression: string, permitted: boolean, confidence: double>>"
)
_VERSION_SUFFIX_PATTERN = re.compile(r"(-\d.*|\+)$")
_TAG_VALUE_PATTERN = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?([^\r\n]*)""")


def scan_licenses(
    docs: DataFrame,
    allowed: Collection[str] = PERMISSIVE_LICENSES,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``findings``, ``labels``, ``permitted`` and ``confidence`` columns.

    Each finding holds the matched phrase, the index of its first word, its labels and license
    expression, whether it is permitted, and a confidence: 1 for a valid SPDX tag and
    ``1 - 2^-words`` for a notice. A notice nested in a longer one, such as "general public license"
    in "lesser general public license", is reported with no labels and a null ``permitted``.

    ``allowed`` holds lowercase labels (``gpl``), identifiers (``gpl-2.0-only``), or either with an
    exception (``gpl with classpath-exception-2.0``). A text is permitted if all its findings are.
    A malformed tag is labeled ``unreadable`` and is not permitted.

    Texts without findings, including null and empty texts, get no labels, confidence 0 and a null
    ``permitted``. Each text is scanned independently and without truncation, so duplicate rows are
    preserved, IDs are ignored and empty input yields empty output. Existing columns with the same
    name as an output column are overwritten.
    """
    scanner = _LicenseScanner(dict(notices), frozenset(allowed))
    scanned_df = with_text_metrics(docs, text_column, scanner.scan, _FINDINGS_SCHEMA)
    return scanned_df.withColumns(
        {
            "labels": F.array_sort(F.array_distinct(F.flatten("findings.labels"))),
            "permitted": F.array_min("findings.permitted"),
            "confidence": F.coalesce(F.array_max("findings.confidence"), F.lit(0.0)),
        }
    )


def _strip_version(identifier: str) -> str:
    return _VERSION_SUFFIX_PATTERN.sub("", identifier)


@dataclass
class _LicenseScanner:
    notices: dict[str, str]
    allowed: frozenset[str]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase in (*self.notices, SPDX_TAG):
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array) -> dict:
        words = TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC)
        matches = sorted(self._places(words), key=lambda match: (match[0], -match[1]))
        tag_offsets = [
            words.starts[start] for start, _, phrase in matches if phrase == SPDX_TAG
        ]
        tag_limits = iter([*tag_offsets[1:], len(words.data)])
        findings = [[] for _ in range(len(texts))]
        max_end = 0
        for start, end, phrase in matches:
            if phrase == SPDX_TAG:
                tag_value = _TAG_VALUE_PATTERN.match(
                    words.data, words.ends[end - 1], next(tag_limits)
                )[1]
                finding = self._read_tag(tag_value.decode())
            elif end > max_end:
                label = self.notices[phrase]
                terms = LicenseTerms(
                    label, frozenset([label]), self._permits(label, None)
                )
                finding = _build_finding(terms, 1 - 0.5 ** (end - start))
            else:
                finding = {"labels": []}
            max_end = max(max_end, end)
            text_index = words.owners[start]
            findings[text_index].append(
                {"phrase": phrase, "word": start - words.bounds[text_index], **finding}
            )
        return {"n_words": words.counts, "findings": findings}

    def _places(self, words: TokenizedTexts) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, phrase)`` for each match, as word indices with ``end`` exclusive."""
        buffer = np.frombuffer(words.data, np.uint8).copy()
        keep_mask = words.flag_bytes(ALPHANUMERIC).copy()
        buffer[words.ends], keep_mask[words.ends] = ord(" "), True
        space_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        normalized_text = " " + buffer[keep_mask].tobytes().decode("latin-1")
        for end_offset, phrase in self._automaton.iter(normalized_text):
            end = int(space_offsets.searchsorted(end_offset))
            start = end - phrase.count(" ") - 1
            if words.owners[start] == words.owners[end - 1]:
                yield start, end, phrase

    def _read_tag(self, tag_value: str) -> dict:
        if terms := evaluate_license_expression(tag_value, self._permits):
            return _build_finding(terms, 1.0)
        return _build_finding(
            LicenseTerms(UNREADABLE, frozenset([UNREADABLE]), False), 0.5
        )

    def _permits(self, identifier: str, exception: str | None) -> bool:
        candidates = [identifier, _strip_version(identifier)]
        if exception:
            candidates += [f"{name} with {exception}" for name in candidates]
        return not self.allowed.isdisjoint(candidates)


def _build_finding(terms: LicenseTerms, confidence: float) -> dict:
    return {
        "labels": sorted({_strip_version(identifier) for identifier in terms.licenses}),
        "expression": terms.expression,
        "permitted": terms.permitted,
        "confidence": confidence,
    }
