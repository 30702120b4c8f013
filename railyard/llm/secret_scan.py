"""Credentials in texts, told apart by how many owners hold the same value.

A value that many unrelated owners hold is a documentation example that was
copied around; one that a single owner holds is likely a live credential.
Values leave their text only as SHA-256 hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.storage import stored


@dataclass(frozen=True)
class Kind:
    """A candidate pattern. ``group`` is the value, of ``least`` characters or more.

    ``alone``: a match proves a credential by itself; other kinds count only if
    few owners hold the value.
    """
    name: str
    pattern: str
    group: int
    least: int
    alone: bool = True


KINDS = (
    Kind("assign", "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Kind("access", "AKIA[A-Z0-9]+", 0, 18),
    Kind("hex", "[0-9a-f]{16,}", 0, 16),
    # The password in the address of a service.
    Kind("url", "://[^\\s:/@]{0,100}:([^\\s/@]{3,200})@(?=[A-Za-z0-9\\[])", 1, 3),
    Kind("key", "-----BEGIN (?:[A-Z0-9]+ ){0,3}PRIVATE KEY(?: BLOCK)?-----([^-]{16,})-----END", 1, 16),
    # Prefixes that services give their tokens.
    Kind("prefixed", "(?<![A-Za-z0-9])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|rk_live_|npm_|AIza)[A-Za-z0-9_-]{16,}", 0, 20),
    # Long runs that mix letters and digits.
    Kind("bare", "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24, alone=False),
)
#: A value held by this many owners is a copied example.
EXAMPLE_OWNERS = 3


def _matches(kind: Kind, rank: int) -> Column:
    """The kind's matches in order: the gap before each, its length, and its value."""
    found = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all("text", F.lit(kind.pattern), F.lit(kind.group))
    return F.when(F.col("text").rlike(kind.pattern), F.transform(
        F.arrays_zip(F.split("text", kind.pattern, -1).alias("gap"), found.alias("match"), value.alias("value")),
        lambda x, i: F.struct(
            F.lit(rank).alias("kind"), i.alias("nth"), F.length(x["gap"]).alias("gap"),
            F.length(x["match"]).alias("size"), F.length(x["value"]).alias("value_size"),
            F.sha2(x["value"], 256).alias("value_hash")))).otherwise(F.array())


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               repo_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """One row per candidate span, and one without a span for each text that has none.

    ``row`` tells input rows apart where ids repeat or are null. Null text is empty.
    """
    kinds = F.concat(*[_matches(k, i) for i, k in enumerate(KINDS)])
    least = F.element_at(F.array(*[F.lit(k.least) for k in KINDS]), F.col("kind") + 1)
    per_kind = Window.partitionBy("row", "kind").orderBy("nth")
    return (
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                    F.col(repo_col).cast("string").alias("repo"), F.col(owner_col).cast("string").alias("owner"))
        .select("id", "repo", "owner", F.monotonically_increasing_id().alias("row"), kinds.alias("spans"))
        .select("id", "repo", "owner", "row", F.inline_outer("spans"))
        # Gaps and matches alternate, so a running sum of both gives positions.
        .withColumn("end", F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(per_kind))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("good", F.coalesce(F.col("value_size") >= least, F.lit(False)))
        .select("row", "id", "repo", "owner", "good",
                *[F.when(F.col("good"), F.col(c)).alias(c) for c in ("kind", "start", "end", "value_hash")]))


def ownership(spans: DataFrame) -> DataFrame:
    """How many repositories and owners hold each value; an unknown owner counts as one owner."""
    held = spans.where("value_hash is not null").select(
        "value_hash", F.coalesce("owner", F.lit("")).alias("owner"), "repo").distinct()
    return (held.groupBy("value_hash", "owner").agg(F.count("*").alias("repos"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repos").alias("repos")))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repo_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per input row: id and ``found``, its credential spans by start, then kind.

    Each span has its kind, start and end (code points, end exclusive), how many
    owners and repositories hold its value, and ``live``: fewer than
    ``example_owners`` owners. Kinds that prove nothing alone are listed only when
    live and clear of other spans. Texts without credentials have an empty list.
    """
    spans = stored(candidates(docs, id_col, text_col, repo_col, owner_col), "secret-candidates")
    # Rows without a value get keys of their own: nulls would all meet in one task.
    keyed = spans.withColumn("key", F.coalesce("value_hash", F.col("row").cast("string")))
    judged = keyed.join(ownership(spans).withColumnRenamed("value_hash", "key"), "key", "left")
    span = F.struct("start", "kind", "end", "owners", "repos", (F.col("owners") < example_owners).alias("live"))
    proof = [i for i, k in enumerate(KINDS) if k.alone]
    return (
        judged.groupBy("row").agg(
            F.first("id").alias(id_col),
            F.sort_array(F.collect_list(F.when(F.col("good") & F.col("kind").isin(proof), span))).alias("sure"),
            F.sort_array(F.collect_list(F.when(
                F.col("good") & ~F.col("kind").isin(proof) & (F.col("owners") < example_owners), span))).alias("likely"))
        .select(id_col, F.sort_array(F.concat("sure", F.filter("likely", lambda x: ~F.exists(
            "sure", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))))).alias("found"))
        .select(id_col, F.transform("found", lambda x: x.withField("kind", F.element_at(
            F.array(*[F.lit(k.name) for k in KINDS]), x["kind"] + 1))).alias("found")))
