"""Phrase counts and scores against a plain recount."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from railyard.llm import collocations
from tests.llm.rows import documents, odd_texts

LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def recount(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    out = []
    for lang, held in counts.items():
        held = {p: n for p, n in held.items() if n >= least}
        within = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        rows = []
        for p, a in held.items():
            if len(p) > 1 and not any(within(p, q) and n >= a for q, n in held.items()):
                score, _, l, r = min((1000 * a * words[lang] // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_equals_a_plain_recount(spark):
    drawn = random.Random(5)
    phrases = ["New York City", "à la carte", "of the", "the", "of", "river\tstone", "a b a b a", "x. y", "größe;"]
    rows = [(i, " ".join(drawn.choices(phrases, k=30)), drawn.choice(["en", "fr", None]), None) for i in range(40)]
    rows += [(*t, None, None) for t in odd_texts() if t[0] != 4]
    got = collocations.mine(documents(spark, rows).repartition(7), least=5, top=25)  # several shards of each language
    assert sorted(map(tuple, got.collect())) == recount(rows, 5, 25)


def test_no_frequent_phrase(spark):
    assert collocations.mine(documents(spark, [])).count() == 0
    assert collocations.mine(documents(spark, odd_texts()[:4])).count() == 0


def test_permutation_can_be_undone():
    for id_bits in (1, 9, 17, 32):
        layout = collocations.Layout(id_bits, 8)
        pairs = np.random.default_rng(1).integers(0, 1 << 2 * id_bits, 1000, np.uint64, endpoint=False) if id_bits < 32 \
            else np.arange(2**64 - 1000, 2**64 - 1, dtype=np.uint64)
        assert (layout.restored(layout.permuted(pairs)) == pairs).all()
        assert layout.permuted(pairs).max() < 1 << layout.bits
