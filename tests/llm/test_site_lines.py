"""Lines are dropped by their share of their own site's pages."""

from __future__ import annotations

import random
from collections import Counter

from railyard.llm.site_lines import drop_site_lines
from tests.llm.rows import documents, odd_texts, prose


def test_drops_only_lines_common_within_the_site(spark):
    pages = [(i, f"Menu: home\n{prose(i, 30)}\n  Menu: home ", "en", "a") for i in range(20)]
    pages += [(i, f"{prose(i, 30)}" + ("\nMenu: home" if i == 30 else ""), "en", "b") for i in range(20, 60)]
    got = {r.doc_id: r for r in drop_site_lines(documents(spark, pages), ratio=0.1).collect()}
    for doc_id, text, _, site in pages:
        assert got[doc_id].text == (text.split("\n", 1)[1].rsplit("\n", 1)[0] if site == "a" else text)
        assert got[doc_id].site_lines.dropped == (2 if site == "a" else 0)


def test_copied_pages_stay_whole(spark):
    copy = prose(3, 50)
    got = drop_site_lines(documents(spark, [(i, copy, "en", "a") for i in range(10)]), ratio=0.1).collect()
    assert {r.text for r in got} == {copy}
    assert all(r.site_lines.boilerplate > 0 and r.site_lines.dropped == 0 for r in got)


def test_odd_rows_and_columns_stay(spark):
    docs = documents(spark, odd_texts())
    got = drop_site_lines(docs)
    assert got.columns == [*docs.columns, "site_lines"]
    assert sorted(map(str, got.drop("site_lines").collect())) == sorted(map(str, docs.collect()))
    assert drop_site_lines(documents(spark, [])).count() == 0


def test_short_pages_lose_a_long_frame_and_copied_text_stays(spark):
    menu = "\n".join(f"Menu entry number {i}" for i in range(10))
    article = "\n".join(f"Sentence {i} of an article that several pages copy." for i in range(20))
    pages = [(i, f"{menu}\nPage {i} has {'much ' * 60}text", "en", "a") for i in range(20)]
    pages += [(50, f"{menu}\nShort.", "en", "a")] + [(60 + i, f"{menu}\n{article}\nCopy {i}", "en", "a") for i in range(6)]
    got = {r.doc_id: r.text for r in drop_site_lines(documents(spark, pages)).collect()}
    assert got == {i: text.removeprefix(f"{menu}\n") for i, text, *_ in pages}


def test_frames_of_small_sites_and_of_short_pages(spark):
    menu = "\n".join(f"Menu entry number {i}" for i in range(10))
    pages = [(i, f"{menu}\nPage {i}", "en", "short pages") for i in range(100)]
    pages += [(200 + i, f"Menu\n{prose(i, 40)}" + "\nSaid twice" * (i < 2), "en", "four pages") for i in range(4)]
    got = {r.doc_id: r.text for r in drop_site_lines(documents(spark, pages)).collect()}
    assert all(got[i] == f"Page {i}" for i in range(100))
    assert got == got | {i: text.removeprefix("Menu\n") for i, text, *_ in pages[100:]}


def test_lines_equal_a_plain_recount(spark):
    """Every line on more than a tenth of its site's pages goes; the others stay in place."""
    drawn = random.Random(3)
    lines = [f"Line {i} of the site" for i in range(60)]
    pages = [(i, "\n".join([prose(i, 200).replace("\n", " "), *drawn.choices(lines, range(60), k=3)]), "en", f"s{i % 3}") for i in range(150)]
    on = Counter((site, line) for _, text, _, site in pages for line in set(text.split("\n")))
    want = {i: "\n".join(x for x in text.split("\n") if on[site, x] <= 5) for i, text, _, site in pages}
    assert {r.doc_id: r.text for r in drop_site_lines(documents(spark, pages), ratio=0.1).collect()} == want
