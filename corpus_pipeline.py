"""From raw documents to mixed, tokenized training data.

``run(spark, folder)`` takes ``<folder>/documents.parquet`` through all stages.  Each
stage's result is written under the session's shared work folder and read again, so a
lost executor repeats one stage's tasks at most, and every stage can be looked at afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm.bpe import digests, encode
from vitalis.llm.language_id import identify, train
from vitalis.llm.line_dedup import dedup_lines
from vitalis.llm.mixing import in_mixed_order, mix_sources, tempered_weights
from vitalis.llm.near_duplicates import near_duplicates
from vitalis.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fit none of the languages in the table; fill in missing language labels.

    A table without any label gives no language to compare with, so all its documents stay.
    """
    if (model := train(docs)) is None:
        return docs
    found = docs.withColumn("_found", identify("text", model)).filter("_found.accepted")
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of every line that ten or more documents share; drop documents of which nothing is left."""
    lines = dedup_lines(docs, min_docs=10, keep_first=True)
    left = lines.filter("n_dropped = 0 OR text RLIKE '[^ \\t\\n\\u000b\\f\\r]'")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Ids may repeat or be missing, so rows are told apart by id and text; of equal ones, one stays.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    if not rows.groupBy("_row").count().filter("count > 1").isEmpty():
        folder = new_run_dir(spark, "distinct_documents")
        rows.dropDuplicates(["_row"]).write.parquet(folder)
        rows = spark.read.parquet(folder)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = (groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct("doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the documents an order that evens out the sources (weights: square roots of their sizes).

    Files are not read in the order in which they were written, so each document keeps its place (``block``, ``block_row``).
    """
    return in_mixed_order(mix_sources(docs, tempered_weights(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and its place in the mix (``block``, ``block_row``), in that order.

    ``decoded_sha256`` is the digest of the text that the ids give back.  Documents that have no place stay as they come.
    """
    places = [c for c in ("block", "block_row") if c in docs.columns]
    ordered = in_mixed_order(docs) if places else docs
    ids = ordered.select("doc_id", "lang", "source", *places, encode("text").alias("ids"))
    return ids.withColumns({"n_tokens": F.size("ids").cast("long"), "decoded_sha256": digests("ids")["text"]})


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_by_source),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
