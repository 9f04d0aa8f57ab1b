"""Score texts by their likelihood under a subword lattice model and a word unigram model.

The subword model loads its pieces and their scores from an existing vocabulary. The pieces are
fixed, but their scores can be adapted to the training texts by expectation-maximization (EM) over
the table of all distinct words. Pieces never cross word boundaries, so a text's marginal
probability is the product of the marginals of its words and its end-of-text token.

Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text's tokens are its
words plus one end-of-text token.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.llm.arrays import lengths_to_offsets, segment_sums
from lakewarden.llm.frames import (
    join_results,
    row_key,
    temp_column_name,
    compute_text_metrics,
    sanitize_text,
    configure_arrow_batch_size,
)
from lakewarden.llm.lattice import Vocabulary, read_piece_weights
from lakewarden.llm.words import TokenizedTexts, chunk_bounds
from lakewarden.scratch import materialize

_END_TOKEN = ""
_WORD_COUNT_CHUNK_BYTES = 4 << 20
_SCORE_TOTALS_SCHEMA = "n_tokens bigint, n_rare bigint, common_sum double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A subword vocabulary and training word counts. The empty word is the end-of-text token."""

    word_counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int
    vocabulary: Vocabulary


def default_vocabulary_path() -> str:
    """Return the path of the public SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    rounds: int = 2,
    prior_strength: float = 10_000,
    text_column: str = "text",
) -> LanguageModel:
    """Count the words in ``docs`` and adapt a SentencePiece vocabulary's scores to them.

    The original scores initialize EM and act as a prior worth ``prior_strength`` pseudo-counts in
    each round. They are unchanged if ``rounds`` is 0 or the input is empty. A null text is treated
    as empty and contributes only its end-of-text token. Duplicate rows are each counted.
    """
    configure_arrow_batch_size(docs.sparkSession)
    partial_counts_df = docs.select(sanitize_text(text_column)).mapInArrow(
        _count_words, "word string, count long"
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_tokens, n_distinct, n_texts = word_counts_df.agg(
        F.sum("count"),
        F.count("*"),
        F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count"))),
    ).first()
    vocabulary = prior = Vocabulary.of(
        read_piece_weights(vocabulary_path or default_vocabulary_path())
    )
    for _ in range(rounds):
        vocabulary = prior.adapted(
            _compute_expected_piece_counts(word_counts_df, vocabulary), prior_strength
        )
    return LanguageModel(
        word_counts_df, n_tokens or 0, n_distinct, n_texts or 0, vocabulary
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_common_words: int = 1 << 21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, and two log10 probabilities, ``word_score`` and ``score``.

    ``score`` comes from the subword lattice. ``word_score`` uses add-one smoothing: a token has
    probability ``(count + 1) / (N + V + 1)`` for N training tokens, V of them distinct. A token is
    known if its count is above 0.

    Words with a relative frequency of at least ``1 / max_common_words`` are sent to every task;
    there are at most ``max_common_words`` of them. Rare words are joined to the word counts, so
    every word is scored and common words never become shuffle keys.

    Texts are never truncated. A null or blank text is scored on its end-of-text token alone.
    Duplicate rows and rows with null IDs are scored normally, and empty input yields empty output.
    Existing columns with the same name as an output column are overwritten.
    """
    common_words = _collect_common_words(model, max_common_words)
    join_key = row_key(id_column, text_column)
    totals_column = temp_column_name(docs, "sums")
    rare_column = temp_column_name(docs, "rare")
    rare_words = compute_text_metrics(
        docs, text_column, common_words.other_words, "words array<string>"
    )
    word_count = F.coalesce("count", F.lit(0))
    # Use means because duplicate rows share a group, which would inflate sums.
    means = F.struct(
        F.avg(F.log10(word_count + 1)).alias("log"),
        F.avg(F.sign(word_count)).alias("known"),
    )
    rare_means_df = (
        docs.select(join_key.alias("row"), F.explode(rare_words["words"]).alias("word"))
        .join(model.word_counts, "word", "left")
        .groupBy("row")
        .agg(means.alias(rare_column))
    )
    totals_df = docs.withColumn(
        totals_column,
        compute_text_metrics(
            docs, text_column, common_words.sums, _SCORE_TOTALS_SCHEMA
        ),
    )
    n_tokens = F.col(totals_column)["n_tokens"]
    n_rare = F.col(totals_column)["n_rare"]
    rare_log_sum, n_rare_known = (
        n_rare * F.coalesce(F.col(rare_column)[name], F.lit(0.0))
        for name in ("log", "known")
    )
    log_count_sum = (
        F.col(totals_column)["common_sum"] + rare_log_sum + np.log10(model.n_texts + 1)
    )
    outputs = {
        "n_tokens": n_tokens,
        "n_known": n_tokens
        - n_rare
        + F.round(n_rare_known).cast("bigint")
        - int(not model.n_texts),
        "word_score": log_count_sum
        - n_tokens * np.log10(model.n_tokens + model.n_distinct + 1),
        "score": F.col(totals_column)["score"],
    }
    return (
        join_results(totals_df, join_key, rare_means_df)
        .withColumns(outputs)
        .drop(totals_column, rare_column)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0)
        for start, end in chunk_bounds(texts, _WORD_COUNT_CHUNK_BYTES):
            words = TokenizedTexts(pc.ascii_lower(texts[start:end])).strings()
            tokens = pa.concat_arrays([words, pa.repeat(_END_TOKEN, end - start)])
            yield pa.record_batch(pc.value_counts(tokens).flatten(), ["word", "count"])


def _compute_expected_piece_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Run the E-step. Counts are aggregated on executors, so one row per piece is collected."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(vocabulary.log_probs))
        for batch in batches:
            piece_counts += vocabulary.expected_pieces(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]],
            ["piece", "uses"],
        )

    partial_counts_df = word_counts_df.mapInArrow(
        aggregate_partition, "piece bigint, uses double"
    )
    piece_ids, piece_counts = (
        partial_counts_df.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(
        piece_ids.to_numpy(), piece_counts.to_numpy(), len(vocabulary.log_probs)
    )


@dataclass(frozen=True)
class _CommonWords:
    """Lookup table from common word hashes to ``log10(count + 1)`` and lattice scores."""

    hashes: pd.Index
    log_counts: np.ndarray
    scores: np.ndarray
    vocabulary: Vocabulary

    def other_words(self, texts: pa.Array) -> dict[str, pa.Array]:
        words = TokenizedTexts(pc.ascii_lower(texts))
        is_rare = self.hashes.get_indexer(words.hashes) < 0
        offsets = lengths_to_offsets(segment_sums(is_rare, words.bounds))
        return {"words": pa.ListArray.from_arrays(offsets, words.strings(is_rare))}

    def sums(self, texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedTexts(pc.ascii_lower(texts))
        lookup_indices = self.hashes.get_indexer(words.hashes)
        is_rare = lookup_indices < 0
        unscored_tokens = pa.concat_arrays(
            [pa.array([_END_TOKEN]), words.strings(is_rare)]
        ).dictionary_encode()
        scores = self.vocabulary.log10_probs(unscored_tokens.dictionary)[
            unscored_tokens.indices.to_numpy()
        ]

        def sum_by_text(mask: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners[mask], values, len(texts))

        common_indices = lookup_indices[~is_rare]
        return {
            "n_tokens": words.counts + 1,
            "n_rare": segment_sums(is_rare, words.bounds),
            "common_sum": sum_by_text(~is_rare, self.log_counts[common_indices]),
            "score": sum_by_text(~is_rare, self.scores[common_indices])
            + sum_by_text(is_rare, scores[1:])
            + scores[0],
        }


def _collect_common_words(model: LanguageModel, max_common_words: int) -> _CommonWords:
    vocabulary = model.vocabulary

    def hash_and_score(words: pa.Array) -> dict[str, np.ndarray]:
        return {
            "hash": TokenizedTexts(words).hashes.view(np.int64),
            "score": vocabulary.log10_probs(words),
        }

    is_common = (F.col("count") >= model.n_tokens / max_common_words) & (
        F.col("word") != _END_TOKEN
    )
    common_df = model.word_counts.where(is_common)
    word_metrics = compute_text_metrics(
        common_df, "word", hash_and_score, "hash bigint, score double"
    ).alias("word")
    lookup_df = common_df.select(word_metrics, "count").select("word.*", "count")
    hashes, scores, counts = (
        values.to_numpy() for values in lookup_df.toArrow().columns
    )
    return _CommonWords(
        pd.Index(hashes.view(np.uint64)), np.log10(counts + 1), scores, vocabulary
    )
