"""A multiple-instance quality classifier trained on document-level labels.

Each text is treated as a bag of passages. Passage features cover character classes, word lengths,
word endings and repetition, and a gated attention network pools the passages into one score. One
low-quality passage can thus determine a long text's score, whereas averaging would dilute it.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewarden.functions.columns import column
from lakewarden.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    flag_segment_duplicates,
    concat_ranges,
    segment_sums,
)
from lakewarden.llm.attention import AttentionPooling, fit_attention
from lakewarden.llm.descent import Parameters
from lakewarden.llm.frames import hash_sample, compute_text_metrics, with_text_metrics
from lakewarden.llm.text_signals import flag_repeated_phrases
from lakewarden.llm.words import TokenizedTexts

# Byte classes to count. All remaining bytes fall into one additional class.
_BYTE_CLASSES = (
    *(
        character.encode()
        for character in string.ascii_lowercase + string.punctuation + " \n"
    ),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
)
# Coarser classes for the first and last byte of a word.
_EDGE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"?!",
)
_LONG_WORD_LENGTH = 16
_N_FEATURES = (
    (len(_BYTE_CLASSES) + 1) + 2 * (len(_EDGE_CLASSES) + 1) + _LONG_WORD_LENGTH + 3
)
_SCORES_SCHEMA = (
    "score double, n_passages bigint, key_passage bigint, key_weight double"
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier: passage length, feature scaling statistics and network parameters."""

    passage_words: int
    centre: np.ndarray
    spread: np.ndarray
    parameters: Parameters

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        features, n_passages = _extract_passage_features(texts, self.passage_words)
        pooling = AttentionPooling(
            self.parameters, (features - self.centre) / self.spread, n_passages
        )
        bag_offsets = lengths_to_offsets(n_passages)[:-1]
        # Floating-point error depends on batch position, so round to make identical texts tie.
        scores = pooling.scores.round(10)
        weights = pooling.weights.round(10)
        top_passage_indices = np.lexsort(
            (-weights, lengths_to_segment_ids(n_passages))
        )[bag_offsets]
        return {
            "score": scores,
            "n_passages": n_passages,
            "key_passage": top_passage_indices - bag_offsets,
            "key_weight": weights[top_passage_indices],
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_passages: int = 64,
    passage_words: int = 64,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train the classifier on documents labeled 0 or 1 in ``labels``.

    Training uses a deterministic sample of at most ``max_examples`` labeled documents, with long
    ones subsampled to ``max_passages`` evenly spaced passages. Scoring always uses every passage.

    Other label values, null labels and labels with no matching document are ignored. A document
    with both labels is an example of each class. Unless both classes are present, the model gives
    every text the same score, which is 0.5 if there are no examples.
    """
    labels_df = labels.select(
        column(id_column).alias("id"), column(label_column).cast("double")
    )
    valid_labels_df = (
        labels_df.toDF("id", "label").filter(F.col("label").isin(0, 1)).distinct()
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    matched_labels_df = valid_labels_df.join(
        texts.select("id").distinct(), "id", "left_semi"
    )
    sample_hash = F.xxhash64(F.lit(seed), "id", "label")
    sampled_labels_df = hash_sample(
        matched_labels_df, sample_hash, max_examples, matched_labels_df.count()
    )

    build_bags = partial(
        _build_training_bags, passage_words=passage_words, max_passages=max_passages
    )
    bags_df = with_text_metrics(
        texts.join(F.broadcast(sampled_labels_df), "id"),
        "text",
        build_bags,
        "bag array<float>",
    )
    # Limit again to enforce max_examples when several rows share a labeled ID.
    examples = (
        bags_df.select("label", "bag", F.xxhash64(sample_hash, "text").alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    bags = examples["bag"].combine_chunks()
    features = bags.flatten().to_numpy().reshape(-1, _N_FEATURES)
    scaling_features = (
        features if len(features) else np.zeros((1, _N_FEATURES), np.float32)
    )
    mean = scaling_features.mean(axis=0)
    scale = scaling_features.std(axis=0) + 0.05
    bag_sizes = bags.value_lengths().to_numpy() // _N_FEATURES
    parameters = fit_attention(
        (features - mean) / scale, bag_sizes, examples["label"].to_numpy(), seed
    )
    return QualityModel(passage_words, mean, scale, parameters)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, and columns that explain it.

    These are ``n_passages``, ``key_passage`` (the zero-based index of the passage with the highest
    attention weight, the first on ties) and its ``key_weight``. The score depends only on the text,
    which is never truncated. A null or blank text is treated as one passage with no words.
    Duplicate rows are preserved, and empty input yields empty output. Existing columns with the
    same name as an output column are overwritten.
    """
    return with_text_metrics(docs, text_column, model.score, _SCORES_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``threshold``, unchanged."""
    return docs.filter(
        compute_text_metrics(docs, text_column, model.score, _SCORES_SCHEMA)["score"]
        >= threshold
    )


def _extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages; return their features and the count per text."""
    words = TokenizedTexts(texts)
    n_passages = np.maximum(-(-words.counts // passage_words), 1)
    text_indices = lengths_to_segment_ids(n_passages)
    passage_indices = concat_ranges(0, n_passages)
    word_offsets = (
        words.bounds[text_indices]
        + passage_indices * words.counts[text_indices] // n_passages[text_indices]
    )
    byte_offsets = words.text_bounds[text_indices]
    byte_offsets[passage_indices > 0] = words.starts[word_offsets[passage_indices > 0]]
    word_bounds = np.append(word_offsets, len(words.starts))
    n_words = np.diff(word_bounds)
    n_bytes = np.diff(byte_offsets, append=len(words.data))

    edge_classes = words.map_bytes(_build_class_lookup(_EDGE_CLASSES))
    repetition_masks = (
        flag_repeated_phrases(words),
        flag_segment_duplicates(words.hashes, lengths_to_segment_ids(n_words))[1],
    )
    fractions = (
        _class_fractions(
            words.map_bytes(_build_class_lookup(_BYTE_CLASSES)),
            len(_BYTE_CLASSES) + 1,
            n_bytes,
        ),
        _class_fractions(edge_classes[words.starts], len(_EDGE_CLASSES) + 1, n_words),
        _class_fractions(edge_classes[words.ends - 1], len(_EDGE_CLASSES) + 1, n_words),
        _class_fractions(
            np.minimum(words.ends - words.starts, _LONG_WORD_LENGTH) - 1,
            _LONG_WORD_LENGTH,
            n_words,
        ),
        *(
            segment_sums(mask, word_bounds) / np.maximum(n_words, 1)
            for mask in repetition_masks
        ),
        n_words / passage_words,
    )
    return np.sqrt(np.column_stack(fractions)).astype(np.float32), n_passages


def _build_training_bags(
    texts: pa.Array, passage_words: int, max_passages: int
) -> dict[str, pa.Array]:
    features, n_passages = _extract_passage_features(texts, passage_words)
    bag_sizes = np.minimum(n_passages, max_passages)
    text_indices = lengths_to_segment_ids(bag_sizes)
    sampled_indices = (
        lengths_to_offsets(n_passages)[text_indices]
        + concat_ranges(0, bag_sizes)
        * n_passages[text_indices]
        // bag_sizes[text_indices]
    )
    bags = pa.ListArray.from_arrays(
        lengths_to_offsets(bag_sizes * _N_FEATURES), features[sampled_indices].ravel()
    )
    return {"bag": bags}


def _build_class_lookup(classes: tuple[bytes, ...]) -> np.ndarray:
    lookup = np.full(256, len(classes), np.uint8)
    for class_id, members in enumerate(classes):
        lookup[list(members)] = class_id
    return lookup


def _class_fractions(
    class_ids: np.ndarray, n_classes: int, lengths: np.ndarray
) -> np.ndarray:
    """Return each class's fraction per passage, given the passages' concatenated ``class_ids``."""
    flat_indices = np.repeat(np.arange(len(lengths)) * n_classes, lengths) + class_ids
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(lengths, 1)[:, None]
