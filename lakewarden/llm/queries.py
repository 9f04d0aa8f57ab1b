"""Predefined corpus jobs with production parameters, each called as ``f(spark, corpus)``.

The corpus directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
Each public ``*_SQL`` constant is a DuckDB reference query for a job's model-independent columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewarden.functions.columns import byte_length
from lakewarden.llm import (
    license_scan,
    mixing,
    quality_classifier,
    secret_scan,
    sharding,
    url_filter,
)
from lakewarden.llm.decontamination import LeakSearchConfig, find_leaks
from lakewarden.llm.jaccard_join import link_documents
from lakewarden.llm.lm_scoring import fit_language_model, score_texts
from lakewarden.llm.quality_rules import apply_label_model, fit_label_model
from lakewarden.llm.text_signals import with_text_signals
from lakewarden.operators.sizing import create_metadata_df
from lakewarden.queries.lake import table
from lakewarden.scratch import materialize

URL_RULES = (
    {"verdict": url_filter.ALLOW, "host": "org", "path": "/"},
    {"verdict": url_filter.BLOCK, "host": "example.org", "path": "/es/"},
    {"verdict": url_filter.BLOCK, "host": "example.org", "path": "/en/1"},
    {"verdict": url_filter.ALLOW, "host": "com", "path": "/fr/"},
    {"verdict": url_filter.BLOCK, "host": "com", "path": "/de/"},
)
LEAK_SEARCH_CONFIG = LeakSearchConfig(truncated=True, bytes_per_pass=256 << 20)
BASE_NOTICES = ("mit license", "apache license", "general public license")
SOURCE_WEIGHTS = (1, 2, 3)
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
QUALITY_THRESHOLD = 0.3
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT_SQL = "coalesce(text, '')"
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[(ascii(c) >> b) & 1 FOR b IN range(8)] FOR c IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, (xor(crc, b) & 1) * 3988292384), 4294967295))"""


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Allow or block each page using the longest matching URL rule, defaulting to allow."""
    rules = create_metadata_df(spark, URL_RULES, url_filter.RULE_SCHEMA)
    verdicts = url_filter.judge_urls(table(spark, corpus, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str((*r.values(),)) for r in URL_RULES)}),
urls AS (
    SELECT page_id,
           {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents containing most of a benchmark item, with item IDs and maximum similarity."""
    docs = table(spark, corpus, "documents")
    benchmark = table(spark, corpus, "benchmark")
    return find_leaks(docs, benchmark, LEAK_SEARCH_CONFIG).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on 5-word shingles."""
    linked = link_documents(table(spark, corpus, "documents"))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL.format(_TEXT_SQL))} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM split),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w,
        lead(word, 4) OVER w) AS shingle
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n),
sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
overlap AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    docs = table(spark, corpus, "documents").withColumn("held_out", _fold_id(7) == 2)
    model = fit_language_model(docs.filter("held_out IS NOT TRUE"))
    return score_texts(docs, model).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("word_score").alias("base_score"),
        "score",
    )


WORD_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32_SQL} % 7 = 2 AS held_out,
           unnest({_WORDS_SQL.format(_LOWER_SQL.format(_TEXT_SQL))} || ['']) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """Find credential spans in each document. The counts and digest cover regex matches only.

    Regex spans cover the whole match, so an assignment's span starts at the keyword.
    """

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = table(spark, corpus, "documents")
    patterns = secret_scan.PATTERNS
    tagger = secret_scan.fit_secret_tagger(docs)
    return secret_scan.scan_secrets(docs, tagger, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in patterns
        ),
        F.sha2(format_spans(filter_spans(*patterns)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute the words sampled per document for a corpus-sized mix of at most 3 epochs."""
    docs = table(spark, corpus, "documents")
    mix_plan = mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    )
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


SOURCE_SIZES_SQL = f"""
SELECT doc_id, len({_WORDS_SQL.format(_TEXT_SQL)}) AS size,
       (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""


def license_labels(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licenses detected in each document and whether they are all permissive.

    The ``base`` columns and word positions cover only the three most common notices.
    """
    scanned = license_scan.scan_licenses(table(spark, corpus, "documents"))
    label_by_phrase = F.create_map(
        *(
            F.lit(item)
            for phrase in BASE_NOTICES
            for item in (phrase, license_scan.LICENSE_NOTICES[phrase])
        )
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    base_labels = F.array_distinct(
        F.transform("base.phrase", lambda phrase: label_by_phrase[phrase])
    )
    return scanned.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(base_labels), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, "labels")), ",").alias(
            "labels"
        ),
        F.col("confidence").alias("score"),
        "permitted",
    )


BASE_NOTICES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        {_LOWER_SQL.format(_TEXT_SQL)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
labelled AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER w = 'public'
                     AND lead(word, 2) OVER w = 'license' THEN 'gpl' END AS label
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, n_words
"""


def shard_slots(spark: SparkSession, corpus: str) -> DataFrame:
    """Shuffle the documents into 40 shards whose row counts differ by at most one."""
    docs = table(spark, corpus, "documents").select(
        "doc_id",
        (byte_length("text") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, N_SHARDS, text_column="text_crc32").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on four of five folds of the labels."""
    return quality_classifier.fit_quality_model(docs, labels.filter(_fold_id(5) != 0))


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the held-out labels."""
    docs = table(spark, corpus, "documents")
    model = train_quality_model(docs, table(spark, corpus, "labels"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        (_fold_id(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "n_passages",
        "key_passage",
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Mark documents accepted by the label model as kept, unless they are short or repetitive."""
    docs = table(spark, corpus, "documents").select("doc_id", "text")
    signals = materialize(with_text_signals(docs).drop("text"))
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return apply_label_model(signals, fit_label_model(signals)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & F.col("accepted")).alias("kept"),
        F.col("quality").alias("posterior"),
    )


TEXT_SIGNALS_SQL = rf"""
WITH split AS (
    SELECT doc_id, {_TEXT_SQL} AS body, {_WORDS_SQL.format("body")} AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n
    FROM repeated, range(3) shifts(shift) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
