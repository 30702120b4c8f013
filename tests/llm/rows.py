"""Small made-up documents, odd ones included, for tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of river stone amber walks under seven lamps quiet harbour letters Zürich naïve größe москва".split()
#: Columns that share names with what operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, row int, class string, term string, `left` string"


def prose(seed: int, words: int) -> str:
    drawn = random.Random(seed)
    return " ".join(drawn.choice(WORDS) + drawn.choice(["", "", "", ".", ",", "\n"]) for _ in range(words))


def documents(spark: SparkSession, texts: list[tuple]) -> DataFrame:
    """Rows of ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` with clashing extra columns."""
    rows = [(*t, *(None, None)[:4 - len(t)], 1, "x", "y", "z") for t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple]:
    """Null ids and texts, empty and blank texts, a very long one, and repeated rows and ids."""
    long = prose(1, 30_000)
    return [(None, None), (None, "no id here at all today"), (1, None), (2, ""), (3, " \t\n "), (4, long), (4, long),
            (5, "a b c"), (5, "another text under the same id"), (6, "a b c"), (7, "é\x00ü 漢字かな   end"), (7, "é\x00ü 漢字かな   end")]
