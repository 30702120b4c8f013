"""Components against all pairs compared on whole sets; estimates against true similarities."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

import corpus_pipeline
from railyard.llm import near_duplicates as nd
from tests.llm.rows import documents, odd_texts, prose


def word_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} if words else set()


def brute_force(texts) -> Counter:
    """Rows of id, set size, smallest id reachable, and whether it is the row's own."""
    sets = [word_sets(t) for _, t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if label[j] < label[i] and a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i], changed = label[j], True
    least = {}
    for (doc_id, _), k in zip(texts, label):
        if doc_id is not None:
            least[k] = min(least.get(k, doc_id), doc_id)
    return Counter((i, len(s), least.get(k), i == least.get(k)) for (i, _), s, k in zip(texts, sets, label))


def edited(text: str, edits: int, seed: int) -> str:
    drawn, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[drawn.randrange(len(words))] = f"new{drawn.random()}"
    return " ".join(words)


def varied(seed: int, words: int) -> str:
    return " ".join(f"w{random.Random(seed * 1000 + i).randrange(5000)}" for i in range(words))


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 8)  # so that the large group is cut into blocks
    base = varied(1, 150)
    texts = odd_texts() + [(100 + i, edited(base, i % 4, i)) for i in range(40)]
    texts += [(200 + i, varied(i // 2, 60).upper() if i % 2 else varied(i // 2, 60)) for i in range(20)]
    texts += [(300 + i, edited(varied(77, 9), i % 2, i)) for i in range(6)]
    got = nd.near_duplicates(documents(spark, texts)).collect()
    named = Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None)
    assert named == Counter({k: n for k, n in brute_force(texts).items() if k[0] is not None})


def test_one_row_of_each_group_stays(spark):
    texts = [(3, prose(1, 40)), (2, prose(1, 40)), (2, prose(1, 40)), (9, "other words here"), (None, "no id"), (None, "no id"),
             (4, None), (4, None)]
    docs = documents(spark, texts)
    kept = nd.deduplicate(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)[:8]) for r in kept.collect()) == sorted(
        (str(i), str(t)[:8]) for i, t in [(2, prose(1, 40)), (9, "other words here"), (None, "no id"), (4, None), (4, None)])
    assert nd.deduplicate(documents(spark, [])).count() == 0


def test_estimates_are_close():
    for share in (0.5, 0.85, 0.95):
        errors = []
        for seed in range(30):
            drawn = np.random.default_rng(seed).integers(0, 2**64, 4000, dtype=np.uint64)
            n = int(2000 * (1 + share) / 2)  # of 2000 values in the union
            a, b = np.unique(drawn[:n]), np.unique(drawn[2000 - n:2000])
            true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
            errors.append(nd.estimate(nd.registers(a), nd.registers(b)[None], len(a), np.array([len(b)]))[0] - true)
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06


def test_pipeline_groups_texts_from_80_percent_on(spark):
    words = [f"w{i}" for i in range(104)]
    near = [{30: "other", 70: "another"}.get(i, w) for i, w in enumerate(words)]  # 90 of 110 shingles shared
    far = [{20: "x", 50: "y", 80: "z"}.get(i, w) for i, w in enumerate(words)]  # 85 of 115 with the first
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))])
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()} == {1, 3}
