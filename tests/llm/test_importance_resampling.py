"""Weights, noise and ranks against a plain recount."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from railyard.llm.importance_resampling import BUCKETS, importance, resample
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def recount(rows: list[tuple], target: list[str], percent: int) -> Counter:
    def counted(text):
        words = WORD.findall((text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS
                            for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    found = [(i, *counted(text)) for i, text in rows]
    corpus, wanted = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in counted(t)[1])
    s, t = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    scored = []
    for i, n, f in found:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in f)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((x for x in scored if x[1] >= 20), key=lambda x: (-x[4], x[0] is None, x[0]))
    drawn = len(able) * percent // 100
    return Counter([(*x, i + 1 if i < drawn else None) for i, x in enumerate(able)] + [(*x, None) for x in scored if x[1] < 20])


def test_equals_a_plain_recount(spark):
    rows = [(i, prose(i, 5 + i)) for i in range(60)] + [(i, t) for i, t in odd_texts() if i != 4]
    target = [prose(900, 40), prose(901, 3), None, ""]
    docs = documents(spark, rows)
    got = importance(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert Counter(map(tuple, got.collect())) == recount(rows, target, 30)


def test_draws_whole_rows_that_resemble_the_target(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(30))) for i in range(90)] + [(i, prose(i, 30)) for i in range(90, 100)]
    docs = documents(spark, rows)
    target = spark.createDataFrame([(prose(7, 500),)], "text string")
    got = resample(docs, target, percent=10)
    assert got.columns == docs.columns and {r.doc_id for r in got.collect()} == set(range(90, 100))


def test_empty_tables_and_equal_rows(spark):
    none, some = documents(spark, []), documents(spark, [(1, prose(1, 30))] * 10)
    assert importance(none, some).count() == 0
    assert sorted(r["rank"] for r in importance(some, none, percent=50).where("rank is not null").collect()) == [1, 2, 3, 4, 5]
