"""Small synthetic test corpora and pure-Python text normalization and tokenization helpers."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession

from tests.builders import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t\x0b\x0c\r",
        "one",
        " One  two\u00a0three\x1ffour ",
        "\x00 \x00",
    ),
    *(
        "ÉCOLE école Straße İİ 🧪🧪 x",
        "a a a a a a a",
        "same\nsame\n\n \nsame \nsame",
        "w" * 3000,
    ),
]
_STOP_WORDS = "the of and to a in is it was that".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in syllables)


def prose(rng: random.Random, n_words: int) -> str:
    words = []
    for _ in range(n_words):
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.4 else random_word(rng)
        word = word.title() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [85, 6, 9])[0])
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` random word substitutions, deletions or insertions."""
    words = text.split()
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[position : position + n_removed] = [random_word(rng)] * n_added
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    words = prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " | ".join(random_word(rng) for _ in words),
        ]
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with IDs starting at 0, spread across three sources."""
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: row[0])
