from collections import Counter

import corpus_pipeline
from tests.builders import make_df
from tests.llm.corpus import make_documents, apply_random_edits, junk, prose, words_of


def test_stages_filter_expected_documents_and_shards_match_source_mix(
    spark, rng, tmp_path, monkeypatch
):
    clean = [prose(rng, 200) for _ in range(150)]
    benchmark_item = prose(rng, 30)
    contaminated = [
        f"{prose(rng, 100)} {benchmark_item} {prose(rng, 100)}" for _ in range(10)
    ]
    duplicates = [
        apply_random_edits(rng, text, i % 2) for i, text in enumerate(clean[:20])
    ]
    docs = make_documents(
        spark, clean + contaminated + duplicates + [junk(rng, 200) for _ in range(60)]
    )
    tables = {
        "documents": docs,
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(0, benchmark_item)]
        ),
        "labels": docs.filter("doc_id % 4 > 0").selectExpr(
            "doc_id", "int(doc_id < 180) AS quality"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "scratch_folder", lambda *_: f"{tmp_path}/stages"
    )

    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/shards"])

    shard_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    for (name, _), expected_count in zip(corpus_pipeline.STAGES, (180, 160, 150)):
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{name}")
        assert sorted(stage_df.collect()) == sorted(docs.collect())[:expected_count]
    word_counts = Counter(row.source for row in shard_rows for _ in words_of(row.text))
    assert word_counts == {"src0": 5_000, "src1": 10_000, "src2": 15_000}
    assert all(row.n_chars == len(row.text) for row in shard_rows)
    assert sorted(row.slot * 40 + row.shard for row in shard_rows) == list(
        range(len(shard_rows))
    )
