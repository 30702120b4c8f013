"""Collocations: phrases whose words stand together far more often than by chance.

Texts are kept as shards of word ids. Phrases grow word by word: two frequent phrases
that overlap in all but one word make the next longer one, so no rare phrase is ever
counted at length. Each shard counts its phrases in a quotient filter. The pair of ids
is permuted invertibly; the high bits choose a quotient, the others are kept in full as
its sorted remainders, each with a counter. Counts are therefore exact. Filters of all
shards are merged quotient by quotient, and each shard learns which of its phrases are
frequent.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.batches import map_batches, slices
from railyard.llm.storage import stored

LEAST_COUNT = 100
LONGEST = 5
TOP = 2_000
UNKNOWN = "und"
#: Words that a task gathers before it writes a shard for each language.
SHARD_WORDS = 1 << 22
#: Words of the corpus per quotient, about, and the fewest quotients. One task merges a quotient's runs of all shards.
QUOTIENT_WORDS = 1 << 22
LEAST_QUOTIENTS = 1 << 10
#: Tasks that each find the best phrases of their part of a language.
PARTS = 64

_BREAK = b"."
# A-Z become a-z, tabs blanks, and all marks that end a piece the same one.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else _BREAK[0] if c in b".,;:!?\n\x0b\x0c\r" else c
              for c in range(256))


# --- shards of word ids

def _pack(ids: np.ndarray) -> bytes:
    """Ids in few bytes: first the low bytes of all, then the higher ones, which are mostly alike."""
    return zlib.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(held: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(held), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    known: dict[str, defaultdict] = {}
    held: dict[str, list[np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal number
        for lang, parts in held.items():
            ids = np.concatenate(parts)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([number], pa.int64()), "lang": pa.array([lang], pa.string()),
                "words": pa.array([list(known[lang])[1:]], pa.list_(pa.binary())),
                "counts": pa.array([np.bincount(ids)[1:]], pa.list_(pa.int64())),
                "ids": pa.array([_pack(ids)], pa.binary())})
            number += 1
        known.clear(), held.clear()

    size = 0
    for batch in batches:
        for part in slices(batch, "text"):
            by_lang = defaultdict(list)
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                by_lang[lang].append(text)
            for lang, found in by_lang.items():
                words = _BREAK.join(found).translate(_FOLD).replace(_BREAK, b" . ").split()
                if lang not in known:
                    known[lang] = defaultdict(None, {_BREAK: 0})
                    known[lang].default_factory = known[lang].__len__  # the next free id
                ids = np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words))
                held.setdefault(lang, []).append(np.append(ids, np.int32(0)))
                size += len(ids)
            if size >= SHARD_WORDS:
                yield from flush()
                size = 0
    yield from flush()


# --- quotient filters

@dataclass(frozen=True)
class Layout:
    """How pairs of ids below ``1 << id_bits`` are spread over ``1 << quotient_bits`` quotients."""
    id_bits: int
    quotient_bits: int

    @property
    def bits(self) -> int:
        return max(2 * self.id_bits, self.quotient_bits)

    @property
    def remainder(self) -> type:
        return np.uint32 if self.bits - self.quotient_bits <= 32 else np.uint64

    def permuted(self, pairs: np.ndarray) -> np.ndarray:
        """An invertible mixing of ``bits`` bits: odd factors and a shifted exclusive or."""
        mask, half = np.uint64((1 << self.bits) - 1), np.uint64((self.bits + 1) // 2)
        mixed = (pairs * _ODD) & mask
        return ((mixed ^ (mixed >> half)) * _ODD) & mask

    def restored(self, mixed: np.ndarray) -> np.ndarray:
        mask, half = np.uint64((1 << self.bits) - 1), np.uint64((self.bits + 1) // 2)
        mixed = (mixed * _EVEN_OUT) & mask
        return ((mixed ^ (mixed >> half)) * _EVEN_OUT) & mask


_ODD = np.uint64(0x9E3779B97F4A7C15)
_EVEN_OUT = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _pairs(ids: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Where two phrases follow each other by one word, and the permuted pairs there."""
    at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    wide = ids.astype(np.uint64)
    return at, layout.permuted(wide[at] << np.uint64(layout.id_bits) | wide[at + 1])


def _runs(mixed: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """The quotients that sorted values have, and where the run of each begins; the last bound is the end."""
    quotients = mixed >> np.uint64(layout.bits - layout.quotient_bits)
    starts = np.flatnonzero(np.diff(quotients, prepend=np.uint64(1 << 63)))
    return quotients[starts].astype(np.int64), np.append(starts, len(mixed))


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per run."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * values.itemsize).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def _filters(shards: DataFrame, layout: Layout) -> DataFrame:
    """The phrases of each shard: a row per quotient with sorted remainders and their counters."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ids in zip(batch.column("shard").to_pylist(), batch.column("ids")):
                mixed, n = np.unique(_pairs(_unpack(ids.as_buffer()), layout)[1], return_counts=True)
                quotients, bounds = _runs(mixed, layout)
                low = mixed & np.uint64((1 << layout.bits - layout.quotient_bits) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(quotients), pa.array(np.full(len(quotients), shard, np.int64)),
                     _cut(low.astype(layout.remainder), bounds), _cut(n.astype(np.uint32), bounds)],
                    names=["quotient", "shard", "remainders", "counters"])

    return map_batches(shards.select("shard", "ids"), run, "quotient long, shard long, remainders binary, counters binary")


def _merged(filters: DataFrame, layout: Layout, least: int) -> DataFrame:
    """Frequent phrases by quotient.

    Rows without a shard hold them: ``ids`` with ``pairs`` and ``totals``. The others tell
    each shard the ``places`` of frequent phrases in its run, and their ``ids``.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        quotient = key[0].as_py()
        remainders = [np.frombuffer(x.as_buffer(), layout.remainder) for x in table.column("remainders")]
        counters = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("counters")])
        held, where = np.unique(np.concatenate(remainders), return_inverse=True)
        totals = np.zeros(len(held), np.int64)
        np.add.at(totals, where, counters)
        frequent = totals >= least
        ids = np.where(frequent, (np.cumsum(frequent) << layout.quotient_bits) - (1 << layout.quotient_bits) + quotient + 1, 0)
        if len(ids) and ids.max() >= 1 << 32:
            raise ValueError("over 4 billion frequent phrases of one length: raise the least count")
        mixed = held[frequent].astype(np.uint64) | np.uint64(quotient << layout.bits - layout.quotient_bits)
        out = {"shard": [None], "quotient": [quotient], "places": [None], "ids": [ids[frequent].astype(np.uint32).tobytes()],
               "pairs": [layout.restored(mixed).astype(np.int64)], "totals": [totals[frequent]]}
        start = 0
        for shard, run_of in zip(table.column("shard").to_pylist(), remainders):
            found = ids[where[start:start + len(run_of)]]
            start += len(run_of)
            places = np.flatnonzero(found)
            if len(places):
                row = shard, quotient, places.astype(np.uint32).tobytes(), found[places].astype(np.uint32).tobytes(), None, None
                for column, value in zip(out.values(), row):
                    column.append(value)
        return pa.table(out, schema=pa.schema({
            "shard": pa.int64(), "quotient": pa.int64(), "places": pa.binary(), "ids": pa.binary(),
            "pairs": pa.list_(pa.int64()), "totals": pa.list_(pa.int64())}))

    return filters.groupBy("quotient").applyInArrow(
        run, "shard long, quotient long, places binary, ids binary, pairs array<long>, totals array<long>")


def _one_gap(ids: np.ndarray) -> np.ndarray:
    """Ids with one gap where several follow each other."""
    return ids[(ids > 0) | (np.append(ids[1:], 0) > 0)]


def _longer(shards: DataFrame, merged: DataFrame, layout: Layout) -> DataFrame:
    """The shards with ids of the frequent phrases one word longer."""
    # A shard's answers are bounded by its own size.
    answers = stored(merged.where("shard is not null").groupBy("shard").agg(
        F.collect_list(F.struct("quotient", "places", "ids")).alias("answers")), "phrases-of-shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = _unpack(row.column("ids")[0].as_buffer())
                at, mixed = _pairs(ids, layout)
                held, where = np.unique(mixed, return_inverse=True)
                quotients, bounds = _runs(held, layout)
                new = np.zeros(len(held), np.uint32)
                for x in row.column("answers")[0].as_py():
                    start = bounds[np.searchsorted(quotients, x["quotient"])]
                    new[start + np.frombuffer(x["places"], np.uint32)] = np.frombuffer(x["ids"], np.uint32)
                longer = np.zeros(len(ids), np.uint32)
                longer[at] = new[where]
                yield pa.RecordBatch.from_arrays([row.column("shard"), pa.array([_pack(_one_gap(longer))], pa.binary())],
                                                 names=["shard", "ids"])

    return stored(map_batches(shards.join(answers, "shard"), run, "shard long, ids binary"), "shards", large_rows=True)


# --- frequent phrases of each length

def _words(shards: DataFrame, least: int, quotients: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words as ``id, lang, words, n``, and the shards in their ids."""
    found = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "x")) \
        .select("shard", "lang", "place", F.col("x.words").alias("word"), F.col("x.counts").alias("n"))
    frequent = found.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    part = F.pmod(F.xxhash64("lang", "word"), F.lit(quotients))
    # Numbered within parts of even size, so that no task sees all words.
    rank = F.row_number().over(Window.partitionBy("part").orderBy("lang", "word"))
    words = stored(frequent.withColumn("part", part).withColumn("id", (rank - 1) * F.lit(quotients) + F.col("part") + 1), "words")
    # Every word of every shard is looked up; those without an id are rare and left out of the lists.
    looked_up = found.join(words.select("lang", "word", "id"), ["lang", "word"], "left")
    answers = stored(looked_up.groupBy("shard").agg(
        F.collect_list(F.when(F.col("id").isNotNull(), F.col("place"))).alias("places"),
        F.collect_list("id").alias("new")), "words-of-shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = _unpack(row.column("ids")[0].as_buffer())
                new = np.zeros(ids.max(initial=0) + 1, np.uint32)
                new[row.column("places")[0].values.to_numpy() + 1] = row.column("new")[0].values.to_numpy()
                yield pa.RecordBatch.from_arrays([row.column("shard"), pa.array([_pack(_one_gap(new[ids]))], pa.binary())],
                                                 names=["shard", "ids"])

    shards = stored(map_batches(shards.select("shard", "ids").join(answers, "shard"), run, "shard long, ids binary"), "shards", large_rows=True)
    return words.select("id", "lang", F.array(F.col("word").cast("string")).alias("words"), "n"), shards


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
                     longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that a language has ``least`` times or more, and words per language.

    The first table has ``lang, words`` (array) and ``n``, the second ``lang`` and ``total``.
    Counts are exact, overlaps included. Phrases end at ``. , ; : ! ?`` and line breaks.
    Null texts have no words; a null language is ``und``.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                         F.col(text_col).cast("string").cast("binary").alias("text")).where("text is not null")
    shards = stored(map_batches(source, _shards, "shard long, lang string, words array<binary>, counts array<long>, ids binary"),
                    "word-shards", large_rows=True)
    per_shard = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    totals = stored(shards.groupBy("lang").agg(F.sum(per_shard).alias("total")), "word-totals")
    n_words = totals.agg(F.sum("total")).first()[0] or 0
    quotient_bits = (max(LEAST_QUOTIENTS, n_words // QUOTIENT_WORDS) - 1).bit_length()

    held, shards = _words(shards, least, 1 << quotient_bits)
    lengths = [held]
    for _ in range(longest - 1):
        highest = held.agg(F.max("id")).first()[0]
        if highest is None:
            break
        layout = Layout(highest.bit_length(), quotient_bits)
        merged = stored(_merged(_filters(shards, layout), layout, least), "phrase-filters")
        first = merged.where("shard is null").select("quotient", F.posexplode(F.arrays_zip("pairs", "totals")).alias("place", "x"))
        found = first.select(
            (F.col("place").cast("long") * (1 << quotient_bits) + F.col("quotient") + 1).alias("id"),
            F.shiftrightunsigned("x.pairs", layout.id_bits).alias("left"),
            F.col("x.pairs").bitwiseAND((1 << layout.id_bits) - 1).alias("right"), F.col("x.totals").alias("n"))
        start = held.select(F.col("id").alias("left"), "lang", F.col("words").alias("start"))
        end = held.select(F.col("id").alias("right"), F.element_at("words", -1).alias("end"))
        held = stored(found.join(start, "left").join(end, "right").select(
            "id", "lang", F.concat("start", F.array("end")).alias("words"), "n"), "phrases")
        lengths.append(held)
        shards = _longer(shards, merged, layout)
    return reduce(DataFrame.unionByName, lengths).drop("id"), totals


# --- scores

def mine(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT,
         longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times scores by its weakest cut into two parts, found ``l`` and
    ``r`` times: how often it occurs, in thousandths, for each time that chance would
    bring the parts together among ``n`` words. Phrases that only occur inside a longer
    one are left out. Ties go to the more frequent phrase, then in byte order.
    """
    phrases, totals = frequent_phrases(docs, text_col, lang_col, least, longest)
    several = phrases.where(F.size("words") > 1)
    known = lambda part, count: phrases.select("lang", F.col("words").alias(part), F.col("n").alias(count))
    exact = lambda c: F.col(c).cast("decimal(19,0)")

    cuts = (several.join(totals, "lang").select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .withColumn("first", F.slice("words", 1, F.col("k")))
            .withColumn("rest", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
            .join(known("first", "l"), ["lang", "first"]).join(known("rest", "r"), ["lang", "rest"])
            .withColumn("times", exact("n") * exact("total") * 1000).withColumn("parts", exact("l") * exact("r")))
    scored = cuts.groupBy("lang", "words").agg(
        F.min(F.struct(F.expr("times div parts").alias("score"), "k", "l", "r", "n", "total")).alias("cut"))

    size = F.size("words")
    inside = several.where(size > 2).select("lang", "n", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1), lambda m: F.transform(
            F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("words", i, m))))).alias("words"))
    longer = inside.groupBy("lang", "words").agg(F.max("n").alias("longer"))
    kept = scored.join(longer, ["lang", "words"], "left").where("longer is null or longer < cut.n").select(
        "lang", F.array_join("words", " ").alias("phrase"), F.col("cut.n").alias("a"), "cut.l", "cut.r",
        F.col("cut.total").alias("n"), "cut.score")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy("lang", *keys).orderBy(*best))
    # First within parts, so that a language never meets in one task as a whole.
    kept = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    kept = kept.withColumn("rank", rank("part")).where(F.col("rank") <= top).drop("part")
    return kept.withColumn("rank", rank().cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
