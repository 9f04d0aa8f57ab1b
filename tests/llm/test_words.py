import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakewarden.llm.words import TokenizedTexts, chunk_bounds
from tests.llm.corpus import words_of

TEXT_FRAGMENTS = ["a", "b", "abcdefgh", "é", "🧪", "\x00", " ", "\n", "\t", "\u00a0"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
)


def assert_one_to_one(values, hashes):
    assert len(set(zip(values, hashes.tolist(), strict=True))) == len(set(values))
    assert len(set(hashes.tolist())) == len(set(values))


@settings(max_examples=200)
@given(TEXTS)
def test_words_and_hashes_match_reference_tokenizer(texts):
    tokenized = TokenizedTexts(pa.array(["outside the slice", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokenized.strings().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert_one_to_one(expected, tokenized.hashes)
    starts, ends = map(tokenized.code_point_offsets, (tokenized.starts, tokenized.ends))
    assert [
        texts[i][start:end] for i, start, end in zip(tokenized.owners, starts, ends)
    ] == expected


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    expected = [
        [
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    hashes, counts = TokenizedTexts(pa.array(texts)).shingles(size)
    assert counts.tolist() == list(map(len, expected))
    assert_one_to_one(sum(expected, []), hashes)


def test_long_word_hash_depends_on_block_order():
    first, second = "abcdefgh", "ijklmnop"
    assert (
        len(
            np.unique(TokenizedTexts(pa.array([first + second, second + first])).hashes)
        )
        == 2
    )


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["ab", "", "cd", "x" * 50, "ef", ""])
    assert list(chunk_bounds(texts, 4)) == [(0, 3), (3, 4), (4, 5), (5, 6)]
    assert list(chunk_bounds(texts[:0], 4)) == []
