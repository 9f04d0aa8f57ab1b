"""Detect verbatim, lightly edited or truncated benchmark items in training documents.

An item-sized window slides over each text one word at a time. Its SimHash is looked up in a Hamming
index of the items, and each candidate is verified by the exact weighted Jaccard similarity of word
shingles. Short words are common to all texts, so they are down-weighted in fingerprints, and
shingles are weighted by byte length. Words are case-insensitive runs of letters and digits.

Window sizes are rounded down to three significant bits (14, 16, 20, 24, ...) so that items of
similar length can share a scan. An item between two sizes is indexed by its first and last windows
of the smaller size, each covering over 80% of it. Verification always uses the full item length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.frames import (
    join_results,
    row_key,
    temp_column_name,
    compute_text_metrics,
    sanitize_text,
)
from lakewarden.llm.simhash import HammingIndex, simhash, iter_window_fingerprints
from lakewarden.llm.words import ALPHANUMERIC, TokenizedTexts
from lakewarden.scratch import materialize

_INDEX_BYTES_PER_WINDOW = 6_000
_MIN_PART_WORDS = 10
_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and the per-task memory budget for a leak search.

    Changing one word flips about 7 of the 64 fingerprint bits in a 14-word item, and 4 in a 40-word
    item. A benchmark that needs more than ``bytes_per_pass``, at about 12 KB per item, is searched
    in multiple passes over the documents, with the same result.

    With ``truncated``, the first and last two thirds of each item are also indexed, doubling the
    index size. This finds truncated copies, such as a question without its answer, and improves
    recall on edited ones. Matches must still reach ``min_similarity`` against the full item.
    """

    radius: int = 8
    shingle_words: int = 3
    min_similarity: float = 0.5
    bytes_per_pass: int = 128 << 20
    truncated: bool = False

    def item_windows(self, n_words: int) -> set[tuple[int, int]]:
        """Return the (size, offset) of each window to index for an item of ``n_words`` words."""
        part_words = (
            min(max(2 * n_words // 3, _MIN_PART_WORDS), n_words)
            if self.truncated
            else n_words
        )
        sizes = map(_window_size, (n_words, part_words))
        return {(size, offset) for size in sizes for offset in (0, n_words - size)}


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``leaks`` array of benchmark matches and a ``contaminated`` flag to each document.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Each leak is the best-matching passage for
    one item, with fields ``item_id``, ``first_word`` (zero-based), ``n_words`` and ``similarity``.
    All verbatim copies are found, as are edited copies whose fingerprint is within the radius.

    Items with identical text are reported once, under the smallest id. Items without words never
    match; there is no other minimum length. Texts are never truncated, and ties go to the earliest
    passage. Null or blank texts have no leaks, and an empty benchmark matches nothing. Duplicate
    rows and rows with null ids are processed normally, and empty input gives empty output. Existing
    columns with the same names as the outputs are replaced.
    """
    result_df, leaks_col = _with_leaks(docs, benchmark, config, id_column, text_column)
    outputs = {"leaks": F.array_sort(leaks_col), "contaminated": F.size(leaks_col) > 0}
    return result_df.withColumns(outputs).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, leaving the rest unchanged."""
    result_df, leaks_col = _with_leaks(docs, benchmark, config, id_column, text_column)
    return result_df.filter(F.size(leaks_col) == 0).drop(leaks_col)


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a temporary array column of leaks, and that column's name.

    Documents are not shuffled if the benchmark fits in a single pass.
    """
    schema = (
        f"leaks array<struct<item_id: {benchmark.schema['item_id'].dataType.simpleString()},"
        " first_word: bigint, n_words: bigint, similarity: double>>"
    )
    leaks_by_pass = (
        compute_text_metrics(
            docs, text_column, _LeakSearcher(items, config).find, schema
        )["leaks"]
        for items in _split_benchmark(benchmark, config)
    )
    leaks_col = temp_column_name(docs, "leaks")
    new_leaks_col = temp_column_name(docs, "more")
    join_key = row_key(id_column, text_column)
    result_df = docs.withColumn(leaks_col, next(leaks_by_pass))
    for pass_leaks in leaks_by_pass:
        matches = docs.select(
            join_key.alias("row"), F.explode(pass_leaks).alias("leak")
        )
        row_leaks = materialize(
            matches.groupBy("row").agg(F.collect_set("leak").alias(new_leaks_col))
        )
        merged = F.concat(leaks_col, F.coalesce(new_leaks_col, F.array()))
        result_df = (
            join_results(result_df, join_key, row_leaks)
            .withColumn(leaks_col, merged)
            .drop(new_leaks_col)
        )
    return result_df, leaks_col


def _split_benchmark(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[pa.Table]:
    """Deduplicate the items and yield them in one or more blocks of about ``bytes_per_pass``."""
    index_bytes = _INDEX_BYTES_PER_WINDOW * (4 if config.truncated else 2)
    items = benchmark.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + index_bytes)).first()[0] or 0
    n_blocks = total_bytes // config.bytes_per_pass + 1
    for block in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block
        ).toArrow()


def _normalise_and_tokenize(texts: pa.Array) -> TokenizedTexts:
    casefolded = pc.replace_substring(
        pc.replace_substring(pc.utf8_lower(texts), "ß", "ss"), "ς", "σ"
    )
    return TokenizedTexts(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pN\pM]", " "),
        ALPHANUMERIC,
    )


def _is_long_word(words: TokenizedTexts) -> np.ndarray:
    return words.ends - words.starts > _SHORT_WORD_BYTES


def _window_size(n_words: int) -> int:
    shift = max(n_words.bit_length() - 3, 0)
    return n_words >> shift << shift


@dataclass
class _LeakSearcher:
    items: pa.Table
    search: LeakSearchConfig

    @cached_property
    def _item_words(self) -> TokenizedTexts:
        return _normalise_and_tokenize(self.items["text"].combine_chunks())

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, list[tuple[int, int]]]]:
        """Map each window size to its Hamming index and the (item, offset) of each index entry."""
        words = self._item_words
        windows = defaultdict(list)
        fingerprints = defaultdict(list)
        is_long = _is_long_word(words)
        for item in np.flatnonzero(words.counts).tolist():
            start, end = words.bounds[item : item + 2].tolist()
            for size, offset in self.search.item_windows(end - start):
                window = slice(start + offset, start + offset + size)
                windows[size].append((item, offset))
                fingerprints[size].append(
                    simhash(words.hashes[window], is_long[window])
                )
        return {
            size: (
                HammingIndex(np.array(fingerprints[size]), self.search.radius),
                windows[size],
            )
            for size in windows
        }

    def find(self, texts: pa.Array) -> dict[str, list]:
        words = _normalise_and_tokenize(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for doc, item, start, end in sorted(self._candidates(words)):
            best_similarity = (
                best_matches[doc][item][-1] if item in best_matches[doc] else 0
            )
            similarity = (
                self._similarity(words, start, end, item) if best_similarity < 1 else 0
            )
            if (
                similarity > best_similarity
                and similarity >= self.search.min_similarity
            ):
                item_id = self.items["item_id"][item].as_py()
                best_matches[doc][item] = (
                    item_id,
                    start - words.bounds[doc],
                    end - start,
                    similarity,
                )
        return {"leaks": [list(leaks.values()) for leaks in best_matches]}

    def _candidates(self, words: TokenizedTexts) -> set[tuple[int, int, int, int]]:
        """Return the (document, item, start word, end word) indices of each candidate passage."""
        passages = set()
        for size, base, fingerprints in iter_window_fingerprints(
            words.hashes, _is_long_word(words), self._indexes
        ):
            index, windows = self._indexes[size]
            for query, entry in index.search(fingerprints):
                item, offset = windows[entry]
                doc = words.owners[base + query]
                start = base + query - offset
                doc_start, doc_end = words.bounds[doc : doc + 2]
                if base + query + size <= doc_end:
                    end = start + self._item_words.counts[item]
                    passages.add((doc, item, max(start, doc_start), min(end, doc_end)))
        return passages

    def _similarity(
        self, words: TokenizedTexts, start: int, end: int, item: int
    ) -> float:
        passage_shingles = self._weighted_shingles(words, start, end)
        item_words = self._item_words
        item_shingles = self._weighted_shingles(
            item_words, item_words.bounds[item], item_words.bounds[item + 1]
        )
        intersection = (passage_shingles & item_shingles).total()
        return intersection / (
            passage_shingles.total() + item_shingles.total() - intersection
        )

    def _weighted_shingles(
        self, words: TokenizedTexts, start: int, end: int
    ) -> Counter[bytes]:
        spans = zip(words.starts[start:end].tolist(), words.ends[start:end].tolist())
        tokens = [words.data[byte_start:byte_end] for byte_start, byte_end in spans]
        weights: Counter[bytes] = Counter()
        for offset in range(max(len(tokens) - self.search.shingle_words, 0) + 1):
            shingle = b" ".join(tokens[offset : offset + self.search.shingle_words])
            weights[shingle] += len(shingle)
        return weights
