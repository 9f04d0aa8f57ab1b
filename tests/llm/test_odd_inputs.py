"""Test every operator and pipeline stage on null, blank, long and duplicate input and column name collisions."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakewarden.llm.decontamination import find_leaks
from lakewarden.llm.jaccard_join import link_documents
from lakewarden.llm.license_scan import scan_licenses
from lakewarden.llm.lm_scoring import fit_language_model, score_texts
from lakewarden.llm.mixing import plan_mix, assign_round_robin_weights
from lakewarden.llm.quality_classifier import fit_quality_model, score_quality
from lakewarden.llm.quality_rules import apply_label_model, fit_label_model
from lakewarden.llm.secret_scan import fit_secret_tagger, scan_secrets
from lakewarden.llm.sharding import assign_shards
from lakewarden.llm.text_signals import with_text_signals
from lakewarden.llm.url_filter import RULE_SCHEMA, judge_urls
from tests.builders import make_df
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, prose

# Names that operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
host path rule verdict leaks contaminated n_shingles component_id n_links n_tokens score spans size
target taken epoch labels findings shard slot row_number quality votes n_words label id row key word
count block item_id _row _fields _found _leaks _size _key _block _plan _number _position _address
""".split()


def rule_verdicts(docs):
    signals_df = with_text_signals(docs)
    return apply_label_model(signals_df, fit_label_model(signals_df))


OPERATORS = {
    "judge_urls": lambda docs: judge_urls(
        docs,
        make_df(docs.sparkSession, RULE_SCHEMA, [("org", "/", "block")]),
        id_column="doc_id",
        url_column="text",
    ),
    "find_leaks": lambda docs: find_leaks(
        docs,
        make_df(
            docs.sparkSession, "item_id int, text string", [(None, "a a a"), (1, None)]
        ),
    ),
    "link_documents": link_documents,
    "score_texts": lambda docs: score_texts(docs, fit_language_model(docs, rounds=1)),
    "scan_secrets": lambda docs: scan_secrets(docs, fit_secret_tagger(docs, 200)),
    "plan_mix": lambda docs: plan_mix(docs, assign_round_robin_weights(docs, (1, 2))),
    "scan_licenses": scan_licenses,
    "assign_shards": lambda docs: assign_shards(docs, 4),
    "score_quality": lambda docs: score_quality(
        docs,
        fit_quality_model(docs, docs.select("doc_id", F.expr("doc_id % 2 AS quality"))),
    ),
    "rule_verdicts": rule_verdicts,
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_text = "http://a.org/" + prose(random.Random(0), 150_000)
    rows = [
        (doc_id, text, None, "a", None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [
        (None,) * 5,
        (None, "no id", "en", None, 5),
        (4, "same id", "en", "", 7),
        *rows[3:6],
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "odd.`name`", F.create_map(F.lit(1), F.lit(2))
    )
    return docs.withColumns(
        {name.title(): F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def count_document_rows(df):
    return Counter(df.select("doc_id", F.md5("text"), "lang", "source").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(odd_docs, name):
    result_df = OPERATORS[name](odd_docs).cache()
    empty_result_df = OPERATORS[name](
        make_df(odd_docs.sparkSession, DOCUMENT_SCHEMA, [])
    )
    output_columns = empty_result_df.columns[5:]
    assert empty_result_df.collect() == []
    assert count_document_rows(result_df) == count_document_rows(odd_docs)
    expected_columns = {*map(str.lower, odd_docs.columns), *output_columns}
    assert sorted(map(str.lower, result_df.columns)) == sorted(expected_columns)
    assert (
        result_df.select(*output_columns).dtypes
        == empty_result_df.select(*output_columns).dtypes
    )
    passthrough_columns = sorted(set(CONFLICTING_COLUMN_NAMES) - set(output_columns))
    assert {
        value
        for row in result_df.select(*passthrough_columns).collect()
        for value in row
    } == {"mine"}
    non_null_columns = set(output_columns) - {"rule", "permitted", "component_id"}
    assert all(
        None not in row[:] for row in result_df.select(*non_null_columns).collect()
    )
    result_df.unpersist()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_only_input_rows_and_preserves_columns(
    spark, lake, odd_docs, name, stage
):
    result_df = stage(spark, odd_docs, lake)
    rows = result_df.select("doc_id", "Label", "_Row").collect()
    assert rows and set(rows) <= {
        (row.doc_id, "mine", "mine") for row in count_document_rows(odd_docs)
    }
    if name != "sharding":
        assert result_df.dtypes == odd_docs.dtypes
    assert stage(spark, make_df(spark, DOCUMENT_SCHEMA, []), lake).collect() == []
