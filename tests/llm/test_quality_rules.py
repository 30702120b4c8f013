"""Measures against a plain recount; policies and ablations against the ledger's rows."""

from __future__ import annotations

import re
from collections import Counter

from railyard.llm import jobs
from railyard.llm import quality_rules as q
from tests.llm.rows import documents, odd_texts, prose


def recount(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_match_a_recount(spark):
    texts = odd_texts() + [(i + 10, prose(i % 4, 40) + "\n" + prose(i % 3, 12) + "\n" + prose(i % 3, 12)) for i in range(12)]
    texts += [(40, "a b c d e " * 9), (41, "x | y # z\nx | y # z\nx | y # z"), (42, "a b c d e a b c d e a")]
    ledger = q.rule_ledger(documents(spark, texts))
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in ledger.collect())
    assert got == Counter((i, *recount(t)) for i, t in texts)


def test_policies_read_the_same_ledger(spark):
    ledger = q.rule_ledger(documents(spark, [
        (1, prose(5, 60)), (2, "short"), (3, "go go! " * 2 + "w " * 30), (4, " ".join(f"w{i}#" for i in range(40)))])).cache()
    kept = {p: {r.doc_id for r in ledger.where(q.passes(p)).collect()} for p in (q.BASE, q.PRODUCTION)}
    assert kept[q.BASE] == {1, 4} and kept[q.PRODUCTION] == {1}
    report = {(r.policy, r.rule): (r.rejects, r.rejects_alone, r.policy_keeps) for r in q.policy_report(ledger, (q.BASE, q.PRODUCTION)).collect()}
    assert report["base", "few_words"] == (1, 1, 2)
    assert report["training", "symbols"] == (1, 1, 1)


def test_ablations_of_a_whole_table(spark, scratch_dir):
    texts = [(1, prose(5, 60)), (2, "short"), (3, "tiny text"), (4, " ".join(f"w{i}#" for i in range(40))), (5, "a # b"), (6, None)]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: (r.kept, r.only_rule, r.rule_alone) for r in jobs.document_quality(spark, scratch_dir).collect()}
    few = (False, "few_words", 3)
    assert got == {1: (True, None, None), 2: few, 3: few, 4: (False, "symbols", 1), 5: (False, None, None), 6: few}


def test_empty_table(spark):
    ledger = q.rule_ledger(documents(spark, []))
    assert ledger.count() == 0
    assert {r.policy_keeps for r in q.policy_report(ledger, (q.BASE,)).collect()} == {0}
