"""Groups of near-identical documents by HyperMinHash registers and exact checks.

1. Each text becomes its set of distinct five-word shingles. Texts with equal sets
   are one class from here on, so copies cost one row.
2. A class is sketched into buckets. A bucket keeps its smallest hash as a count of
   leading zeros and a few bits after them (a HyperMinHash register).
3. Bands of registers are keys. Classes that share a key meet in the group of the
   key's smallest class, the pivot.
4. Within a group, the Jaccard estimate from registers, corrected for registers that
   agree by chance, drops classes that cannot be near any other. Only the rest are
   compared on their full sets.
5. Links give connected components.

Groups are cut into blocks; a task holds two blocks, so a large group of near copies
is spread out and never lies in one task. A task returns a spanning set of its links,
not all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.batches import map_batches, slices, texts
from railyard.llm.key_filter import flag_matches, join_keys, without_matches
from railyard.llm.storage import stored
from railyard.operators.graph import connected_components

WORDS = 5
BUCKETS = 128
MANTISSA_BITS = 10
#: 25 bands of 5 registers: texts at a similarity of 0.85 share no band once in two million pairs,
#: texts at 0.80 once in 20,000.
BANDS, BAND_SIZE = 25, 5
#: Classes per block. A task holds two blocks, some 5 MB of shingles; a class of a group
#: with more blocks is sent to a task for each other block, so larger blocks copy less.
BLOCK = 400

_ODD = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# For each bucket, the order in which it borrows from others when it is empty.
_BORROW = np.argsort(np.random.default_rng(11).random((BUCKETS, BUCKETS)), axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[62]
    x = (x ^ (x >> np.uint64(29))) * _ODD[63]
    return x ^ (x >> np.uint64(32))


def shingles(text: str, size: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words, A-Z lower-cased.

    A text of fewer words is one shingle, one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    return np.unique(_mixed(sum(hashes[i:i + n] * _ODD[i] for i in range(size))))


def registers(shingle_set: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a sorted set: leading zeros + 1, then mantissa bits; 0 if empty."""
    out = np.zeros(BUCKETS, np.uint16)
    bucket_bits = np.uint64(BUCKETS.bit_length() - 1)
    buckets = (shingle_set >> (np.uint64(64) - bucket_bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    # 53 bits of the rest are exact as a float, whose exponent counts the zeros.
    part, exponent = np.frexp(((shingle_set[first] << bucket_bits) >> np.uint64(11)).astype(np.float64))
    mantissa = np.where(part > 0, (part * 2 - 1) * (1 << MANTISSA_BITS), 0).astype(np.int64)
    out[buckets[first]] = ((54 - exponent) << MANTISSA_BITS) + mantissa
    return out


def bands(sketches: np.ndarray) -> np.ndarray:
    """Band keys of each row of registers; empty buckets borrow a filled one's register first."""
    filled = sketches.copy()
    for row in np.flatnonzero((sketches == 0).any(axis=1) & (sketches != 0).any(axis=1)):
        held = sketches[row] != 0
        source = np.argmax(held[_BORROW], axis=1)
        borrowed = sketches[row][_BORROW[np.arange(BUCKETS), source]]
        filled[row] = np.where(held, sketches[row], borrowed)
    groups = filled[:, :BANDS * BAND_SIZE].astype(np.uint64).reshape(-1, BANDS, BAND_SIZE)
    keys = (groups * _ODD[:BAND_SIZE]).sum(axis=2, dtype=np.uint64)
    return _mixed(keys + np.arange(1, BANDS + 1, dtype=np.uint64) * _ODD[40]).view(np.int64)


def estimate(one: np.ndarray, many: np.ndarray, n_one: int, n_many: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one sketch against many, less the registers that agree by chance.

    Two unrelated smallest hashes share a register if they fall into the same cell,
    whose width is 2 ** -MANTISSA_BITS of its octave; over all octaves that happens
    with probability ln 2 * 2 ** -MANTISSA_BITS * a * b / (a + b) ** 2 for set sizes a, b.
    """
    used = ((many != 0) | (one != 0)).sum(axis=1)
    same = ((many == one) & (one != 0)).sum(axis=1)
    chance = np.log(2) / (1 << MANTISSA_BITS) * n_one * n_many / (n_one + n_many) ** 2
    return np.clip((same / np.maximum(used, 1) - chance) / (1 - chance), 0, 1)


def _digest(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def _sketch(batches: Iterator[pa.RecordBatch], smallest: int) -> Iterator[pa.RecordBatch]:
    """Class, set size, registers and band keys of each text. Sets smaller than
    ``smallest`` are near equal sets only, so they get no keys."""
    for batch in batches:
        for part in slices(batch, "text"):
            sets = [shingles(t) for t in texts(part, "text")]
            sketches = np.stack([registers(s) for s in sets])
            keys = bands(sketches)
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"), "text_key": part.column("text_key"),
                "class": pa.array([_digest(s) if len(s) else None for s in sets], pa.binary()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "registers": pa.array([r.tobytes() for r in sketches], pa.binary()),
                "bands": pa.array([k if len(s) >= smallest else [] for s, k in zip(sets, keys)], pa.list_(pa.int64()))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = [shingles(t) for t in texts(part, "text")]
            yield pa.RecordBatch.from_pydict({
                "class": pa.array([_digest(s) for s in sets], pa.binary()),
                "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})


def _each_group(batches: Iterator[pa.RecordBatch], work: Callable[[pa.Table], pa.RecordBatch | None]
                ) -> Iterator[pa.RecordBatch]:
    """Call ``work`` on each run of rows with equal ``pivot, low, high``, across batch bounds."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("pivot", "low", "high"))))
        start = 0
        for i, key in enumerate(keys):
            if key != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held and (done := work(pa.Table.from_batches(held))) is not None:
                    yield done
                held, start, last = [], i, key
        held.append(batch.slice(start))
    if held and (done := work(pa.Table.from_batches(held))) is not None:
        yield done


def _likely(group: pa.Table, threshold: float) -> pa.RecordBatch | None:
    """Rows of the group whose estimate with another row is not far below the threshold."""
    sketches = np.frombuffer(b"".join(group.column("registers").to_pylist()), np.uint16).reshape(-1, BUCKETS)
    n = group.column("n_shingles").to_numpy()
    keep = np.zeros(len(n), bool)
    for i in range(len(n)):
        found = estimate(sketches[i], sketches, n[i], n)
        # Eight standard errors of an estimate at the threshold; small sets fill few buckets.
        error = np.sqrt(threshold * (1 - threshold) / np.minimum(np.minimum(n, n[i]), BUCKETS * 0.6))
        near = found >= threshold - 8 * error
        near[i] = False
        keep[i] = near.any()
    if not keep.any():
        return None
    return group.select(["pivot", "low", "high", "class"]).filter(pa.array(keep)).combine_chunks().to_batches()[0]


def _links(group: pa.Table, percent: int) -> pa.RecordBatch | None:
    """A spanning set of the group's links, confirmed on full sets."""
    names = group.column("class").to_pylist()
    sets = [np.frombuffer(b, np.uint64) for b in group.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    if len(sets) < 2:
        return None
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
    else:
        values, codes, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rows = np.repeat(np.arange(len(sets)), sizes)
        shared = np.flatnonzero(holders > 1)
        column = np.full(len(values), -1)
        column[shared] = np.arange(len(shared))
        common = np.zeros((len(sets), len(sets)), np.int64)
        at = column[codes]
        for start in range(0, len(shared), 8192):
            inside = (at >= start) & (at < start + 8192)
            holds = np.zeros((len(sets), 8192), np.float32)
            holds[rows[inside], at[inside] - start] = 1
            common += (holds @ holds.T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    linked |= linked.T
    label = np.arange(len(sets))
    while (new := np.where(linked, label[None, :], len(sets)).min(axis=1)).tobytes() != label.tobytes():
        label = new
    members = np.flatnonzero(label != np.arange(len(sets)))
    if not len(members):
        return None
    return pa.RecordBatch.from_pydict({"src": pa.array([names[i] for i in members], pa.binary()),
                                       "dst": pa.array([names[label[i]] for i in members], pa.binary())})


def _in_groups(members: DataFrame, work: Callable, schema: str) -> DataFrame:
    keys = ["pivot", "low", "high"]
    return map_batches(members.repartition(*keys).sortWithinPartitions(*keys),
                       lambda batches: _each_group(batches, work), schema)


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Rows are linked where ``100 * intersection >= percent * union`` of their shingle
    sets. ``component_id`` is the smallest id reachable over links, ``kept`` whether
    it is the row's own. ``text_key`` (a hash of the text) and ``chosen`` name one text
    per component where ids repeat or are null. Texts without words (null included)
    are linked with nothing. Null ids never become a ``component_id`` unless all of
    the component's ids are null.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"),
                         F.col(text_col).cast("string").alias("text"))
    smallest = -(-percent // (100 - percent))  # a set that differs by one shingle must reach the threshold
    rows = stored(map_batches(
        source, partial(_sketch, smallest=smallest),
        "id long, text_key long, class binary, n_shingles long, registers binary, bands array<long>"), "sketches")

    classes = stored(rows.where("class is not null").groupBy("class").agg(
        F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "text_key")).alias("first"),
        F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
        F.first("bands").alias("bands")), "classes")

    # The pivot of each band key that classes share, then each class once per pivot.
    keyed = classes.select("class", F.explode("bands").alias("band"))
    pivots = (keyed.groupBy("band").agg(F.min("class").alias("pivot"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    members = stored(keyed.join(pivots, "band").select("pivot", "class").distinct(), "members")
    # Only groups of several blocks are listed: at most one row per BLOCK members.
    large = stored(members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
                   .where("blocks > 1"), "large-groups")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    spread = (members.join(large, "pivot", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", own)
              .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                  F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("own")))))
              .select("pivot", "class", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    likely = stored(_in_groups(
        spread.join(classes.select("class", "n_shingles", "registers"), "class"),
        partial(_likely, threshold=percent / 100), "pivot binary, low int, high int, class binary"), "likely")
    wanted = (likely.select("class").distinct().join(classes, "class")
              .select(F.col("first.id").alias("id"), F.col("first.text_key").alias("text_key")))
    # A text that passes by chance adds a set that no class asks for, or one that is there already.
    compared = flag_matches(source, F.xxhash64("id", "text_key"), wanted, F.xxhash64("id", "text_key"), "wanted")
    sets = map_batches(compared.where("wanted").select("text"), _sets, "class binary, shingles binary").dropDuplicates(["class"])
    links = stored(_in_groups(likely.join(sets, "class"), partial(_links, percent=percent),
                              "src binary, dst binary").distinct(), "links")

    nodes = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    labels = connected_components(nodes, links)
    grouped = (classes.select("class", "first").join(labels.withColumnRenamed("node", "class"), "class", "left")
               .select("class", "first", F.coalesce("label", "class").alias("component")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("chosen"))
    found = grouped.join(firsts, "component").select("class", "chosen")
    return rows.select("id", "text_key", "n_shingles", F.coalesce("class", F.concat(
        F.lit("-").cast("binary"), F.xxhash64("id").cast("string").cast("binary"))).alias("class")).join(
        found, "class", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("chosen").isNull(), F.col("id")).otherwise(F.col("chosen.id")).alias("component_id"),
        (F.col("chosen").isNull() | F.col("id").eqNullSafe(F.col("chosen.id"))).alias("kept"),
        "text_key",
        (F.col("chosen").isNull() | (F.col("id").eqNullSafe(F.col("chosen.id"))
                                     & (F.col("text_key") == F.col("chosen.text_key")))).alias("chosen"))


def deduplicate(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-identical texts: that with the smallest id.

    Rows that repeat an id and its text count as copies. Texts without words all stay.
    """
    found = stored(near_duplicates(docs, percent, id_col, text_col), "near-duplicates").withColumnRenamed(id_col, "id")
    dropped = found.where(~F.col("chosen")).select("id", "text_key").distinct()
    repeated = stored(found.where("chosen and n_shingles > 0").groupBy("id", "text_key").agg(F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "repeated-rows")

    row_keys = {"id": F.col(id_col).cast("long"), "text_key": F.xxhash64(text_col)}
    if repeated.isEmpty():
        return without_matches(docs, row_keys, stored(dropped, "dropped"))
    again = join_keys(docs, row_keys, repeated, "left_semi").dropDuplicates([id_col, text_col])
    return without_matches(docs, row_keys, stored(dropped.union(repeated), "dropped")).unionByName(again)
