from hashlib import sha256

import pytest

import corpus_pipeline
from vitalis.llm.bpe import decode
from vitalis.llm.mixing import mix_sources, tempered_weights


def test_tokens_keep_the_order_of_the_mix(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', repeat('a ', int(id % 40))) AS text", "'en' AS lang",
                                        "concat('s', int(sqrt(id % 17))) AS source", "10L AS n_chars")
    corpus_pipeline.mix_by_source(spark, docs, "").repartition(7).write.parquet(f"{tmp_path}/mixed")
    out = corpus_pipeline.tokenize(spark, spark.read.parquet(f"{tmp_path}/mixed"), "")
    want = {r.doc_id: (r.block, r.block_row) for r in mix_sources(docs, tempered_weights(docs)).collect()}
    rows = out.select("doc_id", "block", "block_row").collect()
    places = [(r.block, r.block_row) for r in rows]
    assert places == sorted(set(places)) and {r.doc_id: (r.block, r.block_row) for r in rows} == want


def test_tokens_follow_the_places_that_documents_have(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text ', id) AS text", "'en' AS lang", "'s' AS source",
                                       "(299 - id) div 10 AS block", "int((299 - id) % 10) AS block_row")
    out = corpus_pipeline.tokenize(spark, docs, "").select("doc_id", "block", "block_row").collect()
    assert [(r.doc_id, r.block, r.block_row) for r in out] == [(299 - k, k // 10, k % 10) for k in range(300)]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    long, other, third = (" ".join(f"{word}{k}" for k in range(200)) for word in ("a", "b", "c"))
    rows = [(1, long), (2, long + " more"), (2, other), (3, third), (3, third), (None, other + " more"), (None, "one"), (None, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, other + " more"), (0, "one"), (1, long), (3, third)]


def test_tokens_are_decoded_again(spark, tmp_path):
    rows = [(1, "One text, naïve.", "en", "a"), (2, None, "en", "b"), (3, "漢字 and more", "zh", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    corpus_pipeline.tokenize(spark, docs, "").write.parquet(f"{tmp_path}/tokens")
    found = spark.read.parquet(f"{tmp_path}/tokens").select("decoded_sha256", decode("ids").alias("text")).collect()
    assert len(found) == 3 and all(r.decoded_sha256 == sha256(r.text.encode()).hexdigest() for r in found)


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


@pytest.mark.parametrize("rows", [[], [(1, "One text.", None, "a", 9), (None, None, None, None, None), (2, "", None, "a", 0), (2, "", None, "a", 0),
                                       (3, "Other words here.", None, None, 17)]])
def test_whole_run_with_odd_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {r[0] for r in rows}
