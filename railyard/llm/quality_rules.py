"""Quality rules as a ledger: each rule runs once per document and leaves one bit.

``rule_ledger`` measures every document and stores which rules it fails as bits
of one integer. Policies are masks over those bits, so a new policy version, or
the effect of dropping one rule, is read from the ledger without the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named rule; ``bit`` never changes once ledgers hold it."""
    name: str
    bit: int
    fails: str


@dataclass(frozen=True)
class Policy:
    """The rules that one version of a policy rejects on."""
    name: str
    version: int
    rules: tuple[str, ...]


RULES = (
    Rule("few_words", 0, "n_words < 10"),
    Rule("repeated_windows", 1, "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", 2, "10 * n_symbols > n_words"),
    Rule("duplicate_lines", 3, "100 * n_dup_lines > 50 * n_lines"),
    Rule("exclamations", 4, "2 * n_exclamations > n_words"),
    Rule("long_words", 5, "word_chars > 40 * n_words"),
)
BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STRICT = Policy("training", 1, ("few_words", "repeated_windows", "symbols", "duplicate_lines", "exclamations"))
PRODUCTION = Policy("training", 2, STRICT.rules + ("long_words",))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
            "n_repeat_words", "n_exclamations")


def mask(policy: Policy, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the policy's rules; an unknown rule name is an error."""
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in set(policy.rules))


def _covered_words(positions: Column) -> Column:
    """Words inside windows that start at the sorted ``positions``, each counted once."""
    return F.aggregate(
        F.transform(positions, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: id, the measures, and ``failed``, a bit per failed rule.

    Null text counts as empty: no words, so it fails ``few_words``. Repeated rows
    and null ids are kept, one result row each; other columns are ignored. All work
    is within a row, so nothing is shuffled and no group can grow hot.
    """
    measured = (
        docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .withColumn("words", F.filter(F.split("text", SPACE), lambda w: w != ""))
        .withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
        .withColumn("joined", F.concat_ws("", "words"))
        # Hashes of each run of five words; texts with fewer words have none.
        .withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).otherwise(F.array().cast("array<bigint>")))
        # Positions matter only where a window occurs twice, which most texts never have.
        .withColumn("ordered", F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
        .withColumn("repeats", F.sort_array(F.transform(
            F.filter("ordered", lambda x, i:
                     F.coalesce(F.when(i > 0, F.get("ordered", i - 1)["hash"]) == x["hash"], F.lit(False))
                     | F.coalesce(F.get("ordered", i + 1)["hash"] == x["hash"], F.lit(False))),
            lambda x: x["at"])))
        .select(
            id_col,
            F.size("words").cast("long").alias("n_words"),
            F.length("joined").cast("long").alias("word_chars"),
            F.length(F.regexp_replace("joined", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(_covered_words(F.col("repeats")), F.lit(0)).cast("long").alias("n_repeat_words"),
            (F.length("joined") - F.length(F.replace("joined", F.lit("!"), F.lit("")))).cast("long")
            .alias("n_exclamations")))
    bits = [F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long") for r in rules]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy, rules))) == 0


def only_failure(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """The policy's rule that a ledger row fails if it fails just one; else null."""
    hit = F.col("failed").bitwiseAND(F.lit(mask(policy, rules)))
    return F.coalesce(*[F.when(hit == (1 << r.bit), r.name) for r in rules])


def policy_report(ledger: DataFrame, policies: tuple[Policy, ...],
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ablations: for each policy and rule, how many documents the rule rejects,
    rejects alone (kept again if the rule went), and what the policy keeps.

    Rows with equal bits are counted first, so what is compared with the policies
    is at most one row per combination of rules. An empty ledger gives zeros.
    """
    counts = ledger.groupBy("failed").agg(F.count("*").alias("docs"))
    totals = []
    for p in policies:
        hit = F.col("failed").bitwiseAND(F.lit(mask(p, rules)))
        totals += [F.struct(
            F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"), F.lit(r.name).alias("rule"),
            F.coalesce(F.sum(F.when(hit.bitwiseAND(F.lit(1 << r.bit)) != 0, F.col("docs"))), F.lit(0)).alias("rejects"),
            F.coalesce(F.sum(F.when(hit == (1 << r.bit), F.col("docs"))), F.lit(0)).alias("rejects_alone"),
            F.coalesce(F.sum(F.when(hit == 0, F.col("docs"))), F.lit(0)).alias("policy_keeps"))
            for r in rules if r.name in p.rules]
    return counts.agg(F.array(*totals).alias("report")).select(F.inline("report"))
