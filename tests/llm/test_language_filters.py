"""Held-out accuracy on invented languages, and odd texts."""

from __future__ import annotations

import random

from railyard.llm import language_filters as lf
from tests.llm.rows import documents, odd_texts

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung ein ver lich".split(), "cc": "жи во да не пла".split()}


def text(lang: str, seed: int) -> str:
    drawn = random.Random(seed)
    return " ".join("".join(drawn.choices(SYLLABLES[lang], k=drawn.randint(1, 4))) for _ in range(drawn.randint(3, 40)))


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text(lang, i), lang, None) for i, lang in enumerate(list(SYLLABLES) * 60)]
    docs = documents(spark, rows)
    filters = lf.fit(docs.where(~lf.held_out()))
    assert set(filters.languages) == set(SYLLABLES)
    found = lf.predict(docs.where(lf.held_out()), filters).collect()
    assert len(found) > 30
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    filters = lf.fit(documents(spark, [(1, "ka lo mi", "aa", None), (2, None, "bb", None), (3, "x", None, None)]))
    rows = odd_texts() + [(8, "123 -- !"), (9, "mi")]
    docs = documents(spark, rows)
    got = lf.predict(docs, filters)
    assert got.columns == [*docs.columns, "lang_pred", "score"] and got.count() == len(rows)
    for r in got.collect():
        letters = any(c.isalpha() for c in r.text or "")
        assert r.lang_pred == ("aa" if letters else "und")
    nothing = lf.fit(documents(spark, []))
    assert {(r.lang_pred, r.score) for r in lf.predict(docs, nothing).collect()} == {("und", 0.0)}
    assert lf.predict(documents(spark, []), filters).count() == 0


def test_more_languages_than_one_table_word(spark):
    rows = [(i, " ".join(chr(0x4E00 + 50 * i + k) * 2 for k in range(20)), f"l{i:02}", None) for i in range(70)]
    docs = documents(spark, rows)
    assert all(r.lang == r.lang_pred for r in lf.predict(docs, lf.fit(docs)).collect())
