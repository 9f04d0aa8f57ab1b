import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakewarden.llm import queries
from lakewarden.queries.lake import table
from tests.compare import assert_rows, run_sql
from tests.llm.corpus import collect_sorted_by_id, make_documents

STATED_IN_SQL = {
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: queries.NEAR_DUPLICATE_GROUPS_SQL,
    queries.language_model_scores: queries.WORD_SCORES_SQL,
    queries.source_mix: queries.SOURCE_SIZES_SQL,
    queries.license_labels: queries.BASE_NOTICES_SQL,
    queries.quality_verdicts: queries.TEXT_SIGNALS_SQL,
}


@pytest.fixture(scope="module")
def corpus(spark, lake, tmp_path_factory):
    """Copy the sample corpus with nulls injected into every non-ID column and return its path."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "benchmark", "pages"):
        df = table(spark, lake, name)
        id_column, *value_columns = df.columns
        columns_with_nulls = {
            c: F.when(F.xxhash64(id_column, F.lit(c)) % 40 != 0, F.col(c))
            for c in value_columns
        }
        df.withColumns(columns_with_nulls).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(spark, corpus):
    return [
        row.text or ""
        for row in collect_sorted_by_id(table(spark, corpus, "documents"))
    ]


@pytest.mark.parametrize("query", STATED_IN_SQL)
def test_leading_columns_match_reference_sql(spark, corpus, query):
    result_df, (expected_columns, expected_rows) = query(spark, corpus), run_sql(
        corpus, STATED_IN_SQL[query]
    )
    assert result_df.columns[: len(expected_columns)] == expected_columns
    assert_rows(result_df.select(*expected_columns), expected_rows)


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, corpus, texts
):
    items = [
        row.text.casefold()
        for row in table(spark, corpus, "benchmark").dropna().collect()
    ]
    expected = [
        any(item in text for item in items) for text in map(str.casefold, texts)
    ]
    assert any(expected)
    assert [
        row.contaminated
        for row in collect_sorted_by_id(queries.benchmark_leaks(spark, corpus))
    ] == expected


def test_secret_digests_match_reference_regexes(spark, corpus, texts):
    keyword_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?"""
    patterns = {
        "assign": (keyword_pattern + r""" *[:=] *["']?([\w+/.=-]+)""", 8),
        "access": ("(AKIA[A-Z0-9]+)", 16),
        "hex": ("([0-9a-f]+)", 32),
    }
    rows = collect_sorted_by_id(queries.secret_spans(spark, corpus))
    for text, row in zip(texts, rows, strict=True):
        spans = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, (pattern, min_length)) in enumerate(patterns.items())
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        expected_spans = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[2] == kind for span in spans) for kind in patterns
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert any(row.n_assign for row in rows)


def test_assignment_span_starts_at_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    # These are fake credentials for testing.
    cases = {
        f'é🧪 TOKEN" = "{"0123456789abcdef" * 2}"': "assign:3:45,hex:13:45",
        "my_api_key: AKIA123456789012": "assign:3:28,access:12:28",
        f"{'0' * 31}apikey=12345678": "hex:0:32,assign:31:46",
        "password = 1234567": "",
        None: "",
    }
    make_documents(spark, cases).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(queries.secret_spans(spark, str(tmp_path)))
    for row, expected_spans in zip(rows, cases.values(), strict=True):
        assert row[1:4] == tuple(map(expected_spans.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert (
            ",".join(span for span in row.spans.split(",") if "tagged" not in span)
            == expected_spans
        )


def test_shards_are_balanced_with_correct_sizes_and_checksums(spark, corpus, texts):
    rows = collect_sorted_by_id(queries.shard_slots(spark, corpus))
    expected = [(len(data) + 16, zlib.crc32(data)) for data in map(str.encode, texts)]
    assert [(row.size, row.text_crc32) for row in rows] == expected
    assert sorted(row.slot * 40 + row.shard for row in rows) == list(range(len(texts)))


def test_classifier_agrees_with_held_out_labels(spark, corpus):
    scored_df = queries.quality_scores(spark, corpus).join(
        table(spark, corpus, "labels"), "doc_id"
    )
    rows = scored_df.filter("held_out AND quality IS NOT NULL").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in rows)
    assert sum(row.predicted == row.quality for row in rows) >= 0.95 * len(rows) > 0


def test_quality_rules_agree_with_unseen_labels(spark, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus).join(
        table(spark, corpus, "labels"), "doc_id"
    )
    rows = verdicts_df.filter("NOT base_failed AND quality IS NOT NULL").collect()
    agreement_counts = Counter(row.kept == bool(row.quality) for row in rows)
    assert agreement_counts[True] >= 0.99 * len(rows) and not all(
        row.kept for row in rows
    )
