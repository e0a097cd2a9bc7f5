"""Jobs: the text operators wired to the stored tables of a warehouse folder.

Every function takes a SparkSession and the folder that holds the tables
(``<folder>/<table>.parquet``) and returns one row per document or query.  Texts
and id lists are returned as digests, to be compared between runs and systems.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.llm import bpe, language_id, line_dedup, mixing, nearest, personal_data, quality_rules, secrets, token_counts, whitening
from vitalis.llm.manifest import fold, merkle_manifest, proof_hash, row_hash
from vitalis.llm.near_duplicates import near_duplicates
from vitalis.llm.repeated_passages import remove_repeated_passages

TOKEN_LIMIT = 4096


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts of the base kinds and where every span lies."""
    found = personal_data.find_personal_data(_documents(spark, root)).select("doc_id", "spans")
    counts = [personal_data.count_spans("spans", kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list("spans", base_only=True), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))


def repeated_lines_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that at least ten of them share."""
    return line_dedup.dedup_lines(_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in a mix that evens out the sources (weights: square roots of their sizes)."""
    docs = _documents(spark, root).select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes a context window's limit."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return (_documents(spark, root).select("doc_id", size.alias("n_bytes"), token_counts.count_tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def encoding_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    encoded = _documents(spark, root).select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.digests("ids").alias("sha256")).select(
        "doc_id", "n_tokens", F.col("sha256.ids").alias("ids_sha256"), F.col("sha256.text").alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of all documents and which of them the current policy keeps."""
    return quality_rules.rule_ledger(_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failures")


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from models that never see a fifth of them."""
    docs = _documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def repeated_passages_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents without passages of 100 bytes that occur earlier."""
    return remove_repeated_passages(_documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along the eight leading components, decorrelated and of unit variance."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    explained, error, n = ([], None, 0) if model is None else (
        model.explained.tolist(), whitening.identity_error(vectors, model), model.n)
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents with proofs, and a trial: every third document, about, is altered and must be found out."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, row_hash(*fields, lowered))
    rows = _documents(spark, root).select("doc_id", "lang", row_hash(*fields, "text").alias("leaf"), altered.alias("altered"))
    manifest = merkle_manifest(rows, group="lang", key="doc_id").withColumn("folded_root", fold(F.coalesce("altered", "leaf"), F.col("proof")))
    return manifest.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"), "folded_root",
                           (F.col("folded_root") == F.col("root")).alias("verified"))


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts of the fixed patterns' matches and where every span lies."""
    docs = _documents(spark, root).select("doc_id", "text")
    found = docs.select("doc_id", secrets.find_secrets("text", secrets.learn_formats(docs)).alias("spans"))
    matches = F.filter("spans", lambda span: span["kind"] != secrets.LEARNED)
    counts = [personal_data.count_spans("spans", kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(personal_data.span_list(matches), 256).alias("base_sha256"),
                        personal_data.span_list("spans").alias("spans"))
