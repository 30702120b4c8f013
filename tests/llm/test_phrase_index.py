"""Hits against a plain search of every window; near matches on small texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from railyard.llm import phrase_index as p
from tests.llm.rows import documents, odd_texts, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search(texts, items) -> Counter:
    windows: dict = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    out = Counter()
    for doc_id, text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        out[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    return out


def test_hits_match_a_plain_search(spark):
    drawn = random.Random(3)
    items = [(i, prose(i, 25)) for i in range(12)] + [(20, "two lamps"), (21, ""), (22, None), (None, "stone"), (3, prose(3, 25))]
    texts = odd_texts()
    for i in range(30):
        passage = words(items[i % 12][1])[i % 7:i % 7 + drawn.choice([9, 10, 14])]
        texts.append((50 + i, f"{prose(i + 99, 20)} {' -- '.join(passage).upper()} {prose(i + 200, 8)} two, lamps"))
    table = spark.createDataFrame(items, "item_id long, text string")
    got = p.contamination(documents(spark, texts), table).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == search(
        texts, [i for i in items if i[0] is not None])


def test_blocks_of_items_give_the_same_result(spark):
    items = spark.createDataFrame([(i, prose(i, 14)) for i in range(9)], "item_id long, text string")
    index = p.build_index(documents(spark, [(i, prose(i, 14)) for i in range(5)]))
    rows = lambda n: sorted(map(tuple, p.find_passages(index, items, block_words=n).collect()))
    assert rows(30) == rows(10_000) != []


def test_near_matches_need_all_words_close_by(spark):
    items = spark.createDataFrame([(1, "seven quiet lamps")], "item_id long, text string")
    far = " x" * 40
    texts = [(1, "lamps are quiet at seven"), (2, f"lamps quiet{far} seven"), (3, "seven quiet lamps")]
    got = {r.doc_id: (r["items"], r.near_items) for r in p.contamination(documents(spark, texts), items).collect()}
    assert got == {1: ([], ["1"]), 2: ([], []), 3: (["1"], ["1"])}


def test_clean_rows_stay(spark):
    items = spark.createDataFrame([(1, "seven quiet lamps")], "item_id long, text string")
    docs = documents(spark, [(1, "so seven quiet lamps"), (1, "clean"), (None, None), (None, "seven quiet lamps")])
    assert sorted(str(r.text) for r in p.decontaminate(docs, items).collect()) == ["None", "clean"]
    assert p.decontaminate(documents(spark, []), items).count() == 0
    assert p.contamination(docs, items.where("false")).agg({"n_hit": "sum"}).first()[0] == 0
