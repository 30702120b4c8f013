"""A positional inverted index over documents, and benchmark passages found with it.

``build_index`` stores the postings of all words as one row per segment: a run of
documents with, for every term, the sorted positions at which it stands. A phrase is
found by taking the positions of its rarest term, less the term's offset in the
phrase, and keeping those that the lists of its other terms confirm, rarest first.
A document lies whole in one segment, so searching moves no postings between tasks.

The passages searched for are sent to all tasks in blocks of bounded size; each block
is one pass over the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.batches import map_batches, slices, texts
from railyard.llm.key_filter import without_matches
from railyard.llm.storage import stored

#: Consecutive words of a test item that count as its passage.
WINDOW = 10
#: Words around the rarest term of a window within which a near match has all its terms.
REACH = 15
#: Text bytes per segment of the index.
SEGMENT_BYTES = 1 << 18
#: Test words per block: their windows take some 16 MB.
BLOCK_WORDS = 200_000

# Letters, digits and all characters beyond ASCII make words; A-Z become a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
              for c in range(256))


def terms(text: str) -> np.ndarray:
    """Hashes of the text's words in order."""
    words = text.encode("utf-8", "replace").translate(_FOLD).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text", SEGMENT_BYTES):
            found = [terms(t) for t in texts(part, "text")]
            words = np.concatenate(found)
            order = np.argsort(words, kind="stable")
            held, first = np.unique(words[order], return_index=True)
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([segment], pa.int64()),
                "ids": pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                "starts": pa.array([np.concatenate([[0], np.cumsum([len(x) for x in found])])], pa.list_(pa.int64())),
                "terms": pa.array([held.tobytes()], pa.binary()),
                "ends": pa.array([np.append(first[1:], len(words)).astype(np.int64).tobytes()], pa.binary()),
                "positions": pa.array([order.astype(np.int32).tobytes()], pa.binary())})
            segment += 1


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the postings of every whole text and return the stored table.

    ``ids`` are the documents of a segment, ``starts`` the position of each one's first
    word (and the end of the last). Null text has no words. Repeated and null ids keep
    their own places.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return stored(map_batches(
        source, _segments, "segment long, ids array<long>, starts array<long>, terms binary, ends binary, positions binary"),
        "phrase-index", large_rows=True)


@dataclass
class Windows:
    """Test windows: term hashes by offset (0 beyond ``sizes``), and the item of each."""
    words: np.ndarray
    sizes: np.ndarray
    items: list[int]
    order: np.ndarray | None = None


def windows(items: list[tuple[int, str]], size: int = WINDOW) -> Windows:
    """All runs of ``size`` words of each item; a shorter item is one window."""
    words, sizes, names = [], [], []
    for item, text in items:
        found = terms(text or "")
        for i in range(max(1, len(found) - size + 1) if len(found) else 0):
            run = found[i:i + size]
            words.append(np.pad(run, (0, size - len(run))))
            sizes.append(len(run))
            names.append(item)
    return Windows(np.array(words, np.uint64).reshape(-1, size), np.array(sizes, np.int64), names)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Segments one at a time: each is some megabytes."""
    for i in range(batch.num_rows):
        yield batch.slice(i, 1).to_pylist()[0]


def _list_of(row: dict, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether the segment has each wanted term, and where its positions begin and end."""
    held, ends = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.int64)
    if not len(held):
        return np.zeros(wanted.shape, bool), wanted.astype(np.int64), wanted.astype(np.int64)
    at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
    return held[at] == wanted, np.where(at > 0, ends[at - 1], 0), ends[at]


def _search(row: dict, query: Windows, reach: int) -> Iterator[tuple]:
    """``(doc, item, kind, first, end)``: merged word ranges of each item's matches in each document."""
    present, begins, ends = _list_of(row, query.words)
    used = np.arange(query.words.shape[1]) < query.sizes[:, None]
    positions, starts = np.frombuffer(row["positions"], np.int32), np.asarray(row["starts"])
    found = defaultdict(list)
    for w in np.flatnonzero((present | ~used).all(axis=1)):
        lists = {o: positions[begins[w, o]:ends[w, o]] for o in query.order[w][:query.sizes[w]]}
        (rarest, anchors), *others = lists.items()
        docs = np.searchsorted(starts, anchors, "right") - 1
        low, high = np.maximum(anchors - reach, starts[docs]), np.minimum(anchors + reach, starts[docs + 1] - 1)
        phrase = anchors.astype(np.int64) - rarest
        exact = (phrase >= starts[docs]) & (phrase + query.sizes[w] <= starts[docs + 1])
        near = np.ones(len(anchors), bool)
        for offset, held in others:
            next_in = lambda value: held[np.minimum(np.searchsorted(held, value), len(held) - 1)]
            near &= (next_in(low) >= low) & (next_in(low) <= high)
            exact &= next_in(phrase + offset) == phrase + offset
            if not near.any() and not exact.any():
                break
        for kind, hits, first, end in (("phrase", exact, phrase, phrase + query.sizes[w]), ("near", near, low, high + 1)):
            for i in np.flatnonzero(hits):
                begin = starts[docs[i]]
                found[int(docs[i]), query.items[w], kind].append((int(first[i] - begin), int(end[i] - begin)))
    for (doc, item, kind), ranges in found.items():
        for first, end in _merged(ranges):
            yield doc, item, kind, first, end


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((first, end))
    return out


def _in_corpus_order(index: DataFrame, query: Windows) -> Windows:
    """``query`` with each window's offsets from its rarest term in the whole index on."""
    wanted = np.unique(query.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in _rows(batch):
                present, begins, ends = _list_of(row, wanted)
                total += np.where(present, ends - begins, 0)
        yield pa.RecordBatch.from_pydict({"term": pa.array(np.flatnonzero(total)), "n": pa.array(total[total > 0])})

    # At most one row per word of the block.
    counts = np.zeros(len(wanted), np.int64)
    for term, n in (map_batches(index.select("terms", "ends"), count, "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        counts[term] = n
    size = query.words.shape[1]
    by_count = np.where(np.arange(size) < query.sizes[:, None], counts[np.searchsorted(wanted, query.words)], 2**62)
    query.order = np.argsort(by_count, axis=1, kind="stable")
    return query


def find_passages(index: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text",
                  window: int = WINDOW, reach: int = REACH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Where documents of the index hold passages of ``items``.

    One row per merged range of words: ``segment, doc`` (place in the segment), ``item``,
    ``kind``, ``first``, ``end`` (exclusive). Kind ``phrase``: a window stands there word
    for word. Kind ``near``: all terms of a window stand within ``reach`` words of its
    rarest term, in any order. Null and wordless items match nothing.
    """
    spark = index.sparkSession
    items = items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).cast("string").alias("text")) \
        .where("text is not null and item is not null")
    n = items.agg(F.sum(F.size(F.split("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+")))).first()[0] or 0
    blocks = -(-n // block_words)
    schema = "segment long, doc int, item long, kind string, first int, end int"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        query = spark.sparkContext.broadcast(_in_corpus_order(index, windows([tuple(r) for r in rows], window)))

        def search(batches: Iterator[pa.RecordBatch], query=query) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in _rows(batch):
                    hits = [(row["segment"], *hit) for hit in _search(row, query.value, reach)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*hits) if hits else [[]] * 6, [
                            pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.int32(), pa.int32()])],
                        names=["segment", "doc", "item", "kind", "first", "end"])

        found = found.union(map_batches(index.drop("ids"), search, schema))
    return found


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_hit`` (words inside phrases of items),
    ``items`` (ids of those items, sorted as strings) and ``near_items`` (items of near matches)."""
    index = build_index(docs, id_col, text_col)
    found = find_passages(index, items, item_col, item_text_col)
    phrase = F.col("kind") == "phrase"
    per_doc = (found.groupBy("segment", "doc").agg(
        F.sort_array(F.collect_set(F.when(phrase, F.struct("first", "end")))).alias("ranges"),
        F.sort_array(F.collect_set(F.when(phrase, F.col("item").cast("string")))).alias("items"),
        F.sort_array(F.collect_set(F.when(~phrase, F.col("item").cast("string")))).alias("near_items")))
    # Ranges of different items overlap: count what each adds beyond the furthest end so far.
    covered = F.aggregate(
        "ranges", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["first"], a["upto"]))).alias("n"),
            F.greatest(a["upto"], r["end"]).alias("upto")), lambda a: a["n"])
    places = index.select("segment", F.posexplode(F.transform("ids", lambda x, i: F.struct(
        x.alias("id"), (F.get("starts", i + 1) - F.get("starts", i)).alias("n_words")))).alias("doc", "place"))
    none = F.array().cast("array<string>")
    return places.join(per_doc, ["segment", "doc"], "left").select(
        F.col("place.id").alias(id_col), F.col("place.n_words").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def decontaminate(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a phrase of ``items``."""
    index = build_index(docs.select(F.xxhash64(text_col).alias("key"), text_col), "key", text_col)
    found = find_passages(index, items, item_col, item_text_col).where("kind = 'phrase'").select("segment", "doc").distinct()
    places = index.select("segment", F.posexplode("ids").alias("doc", "text_key"))
    held = stored(places.join(found, ["segment", "doc"]).select("text_key").distinct(), "contaminated")
    return without_matches(docs, {"text_key": F.xxhash64(text_col)}, held)
