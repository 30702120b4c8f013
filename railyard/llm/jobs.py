"""One runnable function per corpus query: ``(spark, data_dir) -> DataFrame``.

Each reads its whole table below ``data_dir`` and reports per document, with
digests in place of long texts, so that runs can be compared cheaply.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import (collocations, importance_resampling, language_filters, near_duplicates, phrase_index, pieces,
                          quality_classifier, quality_rules, secret_scan, site_lines, surrogates)
from railyard.llm.storage import stored

#: Documents at least this likely to be good are predicted as such: a bad one kept costs less than a good one lost.
GOOD_FROM = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failed-rule bits and the production policy's verdict for every document.

    ``only_rule`` is the rule without which a document would be kept, and ``rule_alone``
    the number of documents for which that holds.
    """
    ledger = stored(quality_rules.rule_ledger(read(spark, data_dir, "documents")), "quality-ledger")
    ablations = quality_rules.policy_report(ledger, (quality_rules.PRODUCTION,)).select(
        F.col("rule").alias("only_rule"), F.col("rejects_alone").alias("rule_alone"))  # one row a rule
    judged = ledger.withColumn("only_rule", quality_rules.only_failure(quality_rules.PRODUCTION)).join(
        F.broadcast(ablations), "only_rule", "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE)).alias("base_failed"),
        quality_rules.passes(quality_rules.PRODUCTION).alias("kept"), "failed", "only_rule", "rule_alone")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, span digests, and how many look live or copied.

    A document stands for a repository and its source for the owner.
    """
    found = secret_scan.scan_secrets(read(spark, data_dir, "documents"))
    count = lambda test: F.size(F.filter("found", test)).cast("long")
    of_kind = lambda kind: count(lambda x: x["kind"] == kind)
    base = F.filter("found", lambda x: x["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
        count(lambda x: x["live"]).alias("n_live"), count(lambda x: ~x["live"]).alias("n_copied"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, tokenizer_model(), decoded_col="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that most pages of its source carry."""
    pages = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return site_lines.drop_site_lines(pages).select("doc_id", "source", "site_lines.*", "text")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = phrase_index.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def fitted_languages(docs: DataFrame) -> language_filters.Filters:
    """Filters learned from the documents that are not held out."""
    return language_filters.fit(docs.where("doc_id is not null").where(~language_filters.held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; held-out ones show how good the filters are."""
    docs = read(spark, data_dir, "documents")
    return language_filters.predict(docs.select("doc_id", "text"), fitted_languages(docs)).select(
        "doc_id", language_filters.held_out().alias("held_out"), "lang_pred", "score")


def document_surrogates(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Runs with the same ``key`` give the same surrogates; without one, a key that is
    forgotten with the run is drawn, so nothing can be traced back.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key or secrets.token_hex(32)).select("doc_id", "replaced.*", "text")


def document_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles the benchmark, and the documents drawn to match it."""
    found = importance_resampling.importance(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labelled ones; a fifth of the ids is held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_classifier.fit(docs, read(spark, data_dir, "labels").where(~held_out))
    return quality_classifier.predict(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words stand together far more often than by chance."""
    docs = read(spark, data_dir, "documents")
    return collocations.mine(docs)
