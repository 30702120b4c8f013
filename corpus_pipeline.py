"""The corpus pipeline: raw documents to clean, tokenized ones.

Each stage takes the documents that the one before kept, as a stored table, and
``data_dir`` for the tables it compares with. All but the last return the columns of
documents; texts that a stage shortens get a new ``n_chars``.

Run it with ``run(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm import jobs, language_filters, near_duplicates, phrase_index, pieces, site_lines
from railyard.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the filters know; those without any letter go."""
    found = language_filters.predict(docs, jobs.fitted_languages(docs), lang_col="_language", score_col="_score")
    return found.where(F.col("_language") != language_filters.UNKNOWN).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many pages of their source carry. None is left empty: copied pages stay whole."""
    return site_lines.drop_site_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its shingles: the one with the smallest id."""
    return near_duplicates.deduplicate(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return phrase_index.decontaminate(docs, jobs.read(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; each text is decoded again to prove that nothing is lost."""
    tokens = pieces.encode(docs, jobs.tokenizer_model(), decoded_col="decoded")
    return tokens.select(*docs.columns, "ids", (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("restored"))


STAGES = [
    ("language", keep_known_languages),
    ("site lines", drop_boilerplate_lines),
    ("near duplicates", keep_one_of_each_group),
    ("contamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
