"""Drawing documents so that the sample resembles a target text, by importance weights.

Features are all runs of one to three words, counted by hash bucket. A document weighs
more the commoner its buckets are in the target than in the corpus. Gumbel noise, fixed
by the document's id, turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.batches import map_batches, slices
from railyard.llm.key_filter import flag_matches, join_keys
from railyard.llm.storage import stored

#: Feature buckets; their numbers fit 16 bits.
BUCKETS = 10_000
#: Share of the eligible documents that is drawn, in percent.
PERCENT = 5
#: Shorter documents are scored but never drawn.
LEAST_WORDS = 20
SEED = 42

# Letters, digits and all bytes beyond ASCII make words; A-Z become a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))
_GAPS = regex.compile(rb" {2,}")
#: Runs of one, two and three words, each between single spaces. Matches may overlap.
_RUNS = [regex.compile(rb" ([^ ]++(?: [^ ]++){%d})(?= )" % more) for more in range(3)]


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """How many words the text has, and the buckets of its features."""
    spaced = _GAPS.sub(b" ", b" " + text.translate(_FOLD) + b" ")
    hashes = [np.fromiter(map(crc32, map(itemgetter(1), run.finditer(spaced, overlapped=True))), np.uint32)
              for run in _RUNS]
    return len(hashes[0]), (np.concatenate(hashes) % BUCKETS).astype(np.uint16)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = [feature_buckets(t or b"") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([b.tobytes() for _, b in found], pa.binary())], names=["id", "n_words", "buckets"])


def features(docs: DataFrame, id_col: str | None, text_col: str) -> DataFrame:
    """``id, n_words, buckets`` of every whole text; null has no features."""
    source = docs.select((F.col(id_col) if id_col else F.lit(None).cast("long")).alias("id"),
                         F.col(text_col).cast("string").cast("binary").alias("text"))
    return map_batches(source, _features, f"id {source.schema['id'].dataType.simpleString()}, n_words long, buckets binary")


def bucket_counts(found: DataFrame) -> np.ndarray:
    """Features per bucket over all rows of ``features``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                total += np.bincount(np.frombuffer(held.as_buffer(), np.uint16), minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.flatnonzero(total)), "n": pa.array(total[total > 0])})

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in map_batches(found.select("buckets"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to a weight: the log ratio of its smoothed shares, in thousandths."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` from 1 by falling score, then id. The sort is spread over all tasks."""
    # A row's place is its task's number, in the order of the sort, and its number within the task.
    placed = stored(rows.orderBy(F.desc("score"), F.asc_nulls_last("id")).withColumn("place", F.monotonically_increasing_id()),
                    "scores-in-order").withColumn("part", F.shiftright("place", 33))
    before, starts = 0, []
    for part, n in sorted(placed.groupBy("part").count().collect()):  # one row per task
        starts.append((part, before))
        before += n
    starts = rows.sparkSession.createDataFrame(starts, "part long, before long")
    return placed.join(F.broadcast(starts), "part").withColumn(
        "rank", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "place", "before")


def importance(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               target_text_col: str = "text", percent: int = PERCENT, least_words: int = LEAST_WORDS,
               seed: int = SEED) -> DataFrame:
    """One row per document: id, ``n_words``, ``n_features``, ``weight``, ``score`` and, if drawn, ``rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded
    down. Null and empty texts have no features and weight 0. Repeated ids are documents
    of their own with equal noise, and a null id draws noise like any other. An empty
    target makes rare buckets weigh most; an empty corpus gives no rows.
    """
    found = stored(features(docs, id_col, text_col), "features")
    gain = gains(bucket_counts(found), bucket_counts(features(target, None, target_text_col)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x.as_buffer(), np.uint16) for x in batch.column("buckets")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array([len(b) for b in held], pa.int64()),
                 pa.array([int(gain[b].sum()) for b in held], pa.int64())], names=["id", "n_words", "n_features", "weight"])

    kind = found.schema["id"].dataType.simpleString()
    weighed = map_batches(found, weigh, f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(2.0 ** 32)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "scores")

    long_enough = F.col("n_words") >= least_words
    ranked = _ranked(scored.where(long_enough))
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))) \
        .withColumnRenamed("id", id_col)


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that ``importance`` draws, with all their columns. Rows of one id come together."""
    drawn = stored(importance(docs, target, id_col, **options).where("rank is not null").select(id_col), "drawn")
    key = {id_col: F.col(id_col)}
    # Only rows that can be among the drawn ones are shuffled.
    flagged = flag_matches(docs, F.xxhash64(id_col), drawn, F.xxhash64(id_col), "resample_match")
    return join_keys(flagged.where("resample_match").drop("resample_match"), key, drawn, "left_semi")
