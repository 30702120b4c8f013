"""Language identification with bit-sliced Bloom filters of character trigrams.

One table serves all languages: each slot holds a bit per language. The slots of a
trigram, combined by AND, name every language that has it. A text's trigrams are
counted per language, the count expected from false positives is taken off, and the
language with the most left wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railyard.llm.batches import map_batches, schema_with, slices, texts, with_columns
from railyard.llm.storage import stored

#: Labelled documents that a fit reads, about; the filters stop improving well before.
FIT_DOCUMENTS = 20_000
SLOTS = 1 << 20
HASHES = 3
#: A language has a trigram if its share there is at least this part of the largest share anywhere.
SHARE = 0.35
#: Text bytes that a task takes apart at once: each needs some hundred bytes of work space.
TEXT_BYTES = 1 << 18
#: Languages per table word.
WORD = 63
UNKNOWN = "und"

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
_letters: list[np.ndarray] = []


def _is_letter(codes: np.ndarray) -> np.ndarray:
    if not _letters:  # once per process
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0][codes]


def trigrams(batch_texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams of the lower-cased texts, and where each text's end.

    Every run of other characters than letters is one blank, and texts begin and end with one.
    """
    joined = "".join(f" {t.lower()} \0" for t in batch_texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter(codes)
    stop = codes == 0
    if stop.sum() != len(batch_texts):  # texts that hold the separator themselves
        joined = "".join(f" {t.lower().replace(chr(0), ' ')} \0" for t in batch_texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter, stop = _is_letter(codes), codes == 0
    keep = letter | stop
    keep[0] = True
    keep[1:] |= letter[:-1] | stop[:-1]  # of each run of blanks the first
    plain = np.where(letter, codes, np.where(stop, 0, 32)).astype(np.uint64)[keep]
    grams = plain[:-2] | plain[1:-1] << np.uint64(21) | plain[2:] << np.uint64(42)
    inside = (plain[:-2] != 0) & (plain[1:-1] != 0) & (plain[2:] != 0)
    ends = np.flatnonzero(plain == 0)
    return grams[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(ends, len(inside))]


def slots(grams: np.ndarray) -> list[np.ndarray]:
    """The table slots of each trigram, one array per hash."""
    mixed = (grams ^ (grams >> np.uint64(29))) * _ODD[0]
    return [((mixed ^ (mixed >> np.uint64(32))) * odd >> np.uint64(44)).astype(np.int64) for odd in _ODD[:HASHES]]


@dataclass
class Filters:
    """``table[w, slot]`` has bit ``i`` of language ``WORD * w + i``; ``false_rate`` is per language."""
    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", TEXT_BYTES):
            names = np.array(part.column("lang").to_pylist())
            held = texts(part, "text")
            for name in np.unique(names):
                grams, n = np.unique(trigrams([held[i] for i in np.flatnonzero(names == name)])[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([str(name)] * len(grams), pa.string()),
                    "gram": pa.array(grams.astype(np.int64)), "n": pa.array(n.astype(np.int64))})


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        documents: int = FIT_DOCUMENTS) -> Filters:
    """Learn from about ``documents`` rows chosen by a hash of the text; rows without text or language are skipped."""
    spark = labelled.sparkSession
    known = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")) \
        .where("lang is not null and text is not null")
    share = min(1.0, documents / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    counts = stored(map_batches(chosen, _counts, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "trigrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    # Most frequent first, so that a tie goes to the likelier language.
    languages = [r["lang"] for r in totals.orderBy(F.desc("total"), "lang").collect()]
    table = np.zeros((-(-len(languages) // WORD), SLOTS), np.int64)
    if languages:
        numbers = spark.createDataFrame(list(zip(languages, range(len(languages)))), "lang string, number int")
        shares = counts.join(totals, "lang").join(numbers, "lang").select(
            "gram", "number", (F.col("n") / F.col("total")).alias("share"))
        most = shares.groupBy("gram").agg(F.max("share").alias("most"))
        held = (shares.join(most, "gram").where(F.col("share") >= SHARE * F.col("most"))
                .groupBy("gram", F.floor(F.col("number") / WORD).cast("int").alias("word"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, number % {WORD})")).alias("bits")))

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for slot in slots(batch.column("gram").to_numpy().astype(np.uint64)):
                    yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(slot), batch.column("bits")],
                                                     names=["word", "slot", "bits"])

        # At most SLOTS rows per table word reach the driver, however large the corpus.
        filled = (map_batches(held, spread, "word int, slot long, bits long")
                  .groupBy("word", "slot").agg(F.bit_or("bits").alias("bits"))).toPandas()
        table[filled["word"], filled["slot"]] = filled["bits"]
    fill = np.array([(table[i // WORD] >> (i % WORD) & 1).mean() for i in range(len(languages))])
    return Filters(languages, table, fill ** HASHES)


def predict(docs: DataFrame, filters: Filters, text_col: str = "text", lang_col: str = "lang_pred",
            score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its share, 0 to 1, of what all languages score.

    Text that is null or has no letter is ``und`` with score 0, as is all text if
    nothing was learned. Columns of the two names are replaced; every row is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, text_col, TEXT_BYTES):
                grams, ends = trigrams(texts(part, text_col))
                places = slots(grams)
                n = np.diff(ends, prepend=0)
                scores = np.zeros((len(n), len(model.languages)))
                for w, table in enumerate(model.table):
                    bits = table[places[0]] & table[places[1]] & table[places[2]]
                    for i in range(w * WORD, min(len(model.languages), (w + 1) * WORD)):
                        seen = np.concatenate([[0], np.cumsum(bits >> (i % WORD) & 1)])[ends]
                        seen = np.diff(seen, prepend=0)
                        scores[:, i] = (seen - n * model.false_rate[i]) / (1 - model.false_rate[i])
                scores = np.maximum(scores, 0)
                found = (n > 0) & bool(model.languages)
                best = scores.argmax(axis=1) if model.languages else np.zeros(len(n), int)
                total = scores.sum(axis=1)
                score = np.where(found & (total > 0), scores.max(axis=1, initial=0) / np.where(total > 0, total, 1), 0)
                yield with_columns(part, **{
                    lang_col: pa.array([model.languages[b] if f else UNKNOWN for b, f in zip(best, found)], pa.string()),
                    score_col: pa.array(score, pa.float64())})

    return map_batches(docs, run, schema_with(docs.schema, **{lang_col: T.StringType(), score_col: T.DoubleType()}))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of fits: a third of all, chosen by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))
