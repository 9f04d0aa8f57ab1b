import numpy as np
import pytest

from lakewarden.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from lakewarden.llm.simhash import HammingIndex, simhash, iter_window_fingerprints
from tests.builders import make_df, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    apply_random_edits,
    prose,
)


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", enumerate(items))


def find_leaked_items(spark, texts, items, config=LeakSearchConfig()):
    leaks_df = find_leaks(
        make_documents(spark, texts), make_benchmark(spark, items), config
    )
    return [
        [leak.item_id for leak in row.leaks] for row in collect_sorted_by_id(leaks_df)
    ]


@pytest.mark.parametrize("sizes", [(1, 14, 80), (5, 400)])
def test_sliding_fingerprints_match_per_window_simhash(sizes):
    np_rng = np.random.default_rng(1)
    hashes = np_rng.choice(np_rng.integers(2**64, size=30, dtype=np.uint64), 17_000)
    is_high_weight = hashes % 2 == 0
    chunks = list(iter_window_fingerprints(hashes, is_high_weight, sizes))
    for size in sizes:
        fingerprints = np.concatenate(
            [chunk for window_size, _, chunk in chunks if window_size == size]
        )
        assert len(fingerprints) == len(hashes) - size + 1
        for start in [*range(0, len(fingerprints), 97), len(fingerprints) - 1]:
            assert fingerprints[start] == simhash(
                hashes[start:][:size], is_high_weight[start:][:size]
            )


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_search_matches_brute_force(rng, radius):
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    queries = [
        rng.choice(fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 13)))
        for _ in range(3000)
    ]
    matches = HammingIndex(np.array(fingerprints, np.uint64), radius).search(
        np.array(queries, np.uint64)
    )
    assert matches == {
        (i, j)
        for i, query in enumerate(queries)
        for j, fingerprint in enumerate(fingerprints)
        if (query ^ fingerprint).bit_count() <= radius
    }


def test_detects_verbatim_items_regardless_of_position_and_formatting(spark, rng):
    items = [
        prose(rng, size) + " Straße école" for size in (*range(3, 70, 4), 150, 700)
    ]
    templates = (
        lambda item: item,
        lambda item: f"{item} {prose(rng, 50)}",
        lambda item: f"{prose(rng, 20_000)} {item}",
        lambda item: f"{prose(rng, 9)} “{item.upper().replace(' ', ' !\n')}” {prose(rng, 9)}",
    )
    texts = [
        templates[(n + shift) % 4](item)
        for shift in (0, 1)
        for n, item in enumerate(items)
    ]
    assert (
        find_leaked_items(spark, texts, items) == [[n] for n in range(len(items))] * 2
    )


def test_detects_lightly_edited_items_without_false_positives(spark, rng):
    items = [prose(rng, rng.randint(25, 60)) for _ in range(100)]
    texts = [
        f"{prose(rng, 30)} {apply_random_edits(rng, item, 1)} {prose(rng, 30)}"
        for item in items
    ]
    shuffled_items = [
        " ".join(rng.sample(item.split(), len(item.split()))) for item in items
    ]
    clean_texts = (
        [prose(rng, 400) for _ in range(100)] + shuffled_items + EDGE_CASE_TEXTS
    )
    leaked_ids = find_leaked_items(spark, texts + clean_texts, [*items, None, "", "?!"])
    assert sum(leaked_ids[n] == [n] for n in range(100)) >= 93
    assert not any(leaked_ids[100:])


def test_detects_truncated_items_but_not_short_quotations(spark, rng):
    items = [prose(rng, size).split() for size in range(20, 100, 5)]

    def make_excerpt_texts(start_fifth, end_fifth):
        excerpts = (
            words[len(words) * start_fifth // 5 : len(words) * end_fifth // 5]
            for words in items
        )
        return [
            f"{prose(rng, 60)} {' '.join(excerpt)} {prose(rng, 60)}"
            for excerpt in excerpts
        ]

    clean_texts = [
        *make_excerpt_texts(0, 2),
        " ".join(items[4][:20]),
        " ".join(items[4][20:]),
        *EDGE_CASE_TEXTS,
    ]
    texts = make_excerpt_texts(0, 4) + make_excerpt_texts(1, 5) + clean_texts
    config = LeakSearchConfig(truncated=True)
    leaked_ids = find_leaked_items(
        spark, texts, [*map(" ".join, items), None, "a single phrase"], config
    )
    assert leaked_ids == [[n] for n in range(len(items))] * 2 + [[]] * len(clean_texts)


def test_reports_leak_position_and_exact_weighted_similarity(spark):
    item = "aaaa bbbb cccc dddd eeee ffff gggg h"
    passage = "aaaa bbbb cccc dddd eeee ffff gggg x"
    docs_df = make_documents(spark, [f"one two {passage}"])
    config = LeakSearchConfig(radius=14)
    (row,) = find_leaks(
        docs_df, make_benchmark(spark, ["other", item, item]), config
    ).collect()
    assert row.contaminated and row.leaks == [(1, 2, 8, 5 * 14 / (5 * 14 + 2 * 11))]


def test_does_not_match_across_document_boundaries(spark, rng):
    words = prose(rng, 32).split()
    assert find_leaked_items(
        spark, map(" ".join, (words[:8], words[8:])), [" ".join(words)]
    ) == [[], []]


def test_multi_pass_search_finds_all_leaks(spark, rng):
    items = [prose(rng, 20) for _ in range(12)]
    texts = [" ".join(items), items[3], prose(rng, 50), None]
    leaked_ids = find_leaked_items(
        spark, texts, items, LeakSearchConfig(bytes_per_pass=60_000)
    )
    assert leaked_ids == [list(range(12)), [3], [], []]


def test_drop_contaminated_avoids_shuffle_and_handles_empty_benchmark(spark, rng):
    item = prose(rng, 20)
    docs_df = make_documents(spark, [item, "clean", None])
    clean_df = drop_contaminated(docs_df, make_benchmark(spark, [item]))
    assert collect_sorted_by_id(clean_df) == collect_sorted_by_id(docs_df)[
        1:
    ] and "Exchange" not in physical_plan(clean_df)
    assert drop_contaminated(docs_df, make_benchmark(spark, [])).count() == 3
