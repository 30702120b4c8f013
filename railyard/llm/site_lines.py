"""Boilerplate lines by their frequency within a site.

A line that stands on more than ``ratio`` of a site's pages is part of the site's
frame (menus, notices), however rare it is elsewhere, and is dropped there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.llm.storage import stored

RATIO = 0.02
#: On small sites the ratio alone would drop lines that two pages happen to share. Lines on
#: fewer pages than this are boilerplate only if most pages of the site carry them.
FEW_PAGES = 5
#: A page with less text of its own than this share may be a near copy of others. Lines that
#: mostly stand on such pages are copied text, not frame, unless most pages of the site carry
#: them. They stay for near-duplicate removal, which keeps one of the copies; dropping them
#: would lose the text everywhere.
OWN = 0.2


def _key(line: Column) -> Column:
    """Lines count as equal up to blanks around them; lines without a word have no key."""
    bare = F.regexp_replace(line, "^[\\x20\\x09-\\x0D]+|[\\x20\\x09-\\x0D]+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate(pages: DataFrame, site_col: str, text_col: str, ratio: float = RATIO,
                few_pages: int = FEW_PAGES) -> DataFrame:
    """One row per site that has boilerplate: ``site``, ``common``, hashes of those lines, and ``most``,
    those of them that more than half of the pages carry.

    A site's list is bounded: lines on at least ``ratio`` of its pages number at most
    the mean count of lines per page divided by ``ratio``.
    """
    known = pages.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")).where("site is not null")
    totals = known.groupBy("site").agg(F.count("*").alias("pages"))
    lines = known.select("site", F.explode(F.array_distinct(
        F.transform(F.split("text", "\n"), _key))).alias("line")).where("line is not null")
    held = lines.groupBy("site", "line").agg(F.count("*").alias("n")).where("n > 1")
    most = 2 * F.col("n") > F.col("pages")
    return (held.join(totals, "site").where((F.col("n") > ratio * F.col("pages")) & (most | (F.col("n") >= few_pages)))
            .groupBy("site").agg(F.collect_list("line").alias("common"), F.collect_list(F.when(most, F.col("line"))).alias("most")))


def _without(lines: Column, keys: Column) -> Column:
    return F.when(F.size(keys) > 0, F.filter(
        lines, lambda x: ~F.coalesce(F.array_contains(keys, _key(x)), F.lit(False)))).otherwise(lines)


def copied_text(pages: DataFrame, common: DataFrame, site_col: str, text_col: str, own: float = OWN) -> DataFrame:
    """One row per site that has copied pages: ``site`` and ``copied``, those of its common lines that mostly stand on them."""
    hits = (pages.select(F.col(site_col).alias("site"), F.split(text_col, "\n").alias("lines")).join(common, "site")
            .withColumn("hit", F.array_intersect(F.transform("lines", _key), "common")).where(F.size("hit") > 0)
            .select("site", "hit", (F.length(F.array_join(_without(F.col("lines"), F.col("hit")), ""))
                                    < own * F.length(F.array_join("lines", ""))).alias("copy")))
    return (hits.select("site", "copy", F.explode("hit").alias("line")).groupBy("site", "line")
            .agg(F.avg(F.col("copy").cast("int")).alias("copies")).where("copies > 0.5")
            .groupBy("site").agg(F.collect_list("line").alias("copied")))


def drop_site_lines(pages: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = RATIO,
                    few_pages: int = FEW_PAGES, own: float = OWN) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text_col``, and ``site_lines``:
    how many lines the page has, how many are boilerplate, how many were dropped.

    Rows without a site keep all lines, null text stays null, and blank lines are never
    boilerplate. Text that whole pages copy from each other stays, and so does a page that
    would be left without text. Repeated rows count as pages of their own; every row is kept. A column
    named ``site_lines`` is replaced.
    """
    # Written first, so that the join below is planned by the table's true size.
    common = stored(boilerplate(pages, site_col, text_col, ratio, few_pages), "site-lines")
    copied = stored(copied_text(pages, common, site_col, text_col, own), "copied-lines")
    common = stored(common.join(copied, "site", "left").select(
        "site", "common", F.array_except("copied", "most").alias("copied")), "site-frames")
    names = [c for c in pages.columns if c != "site_lines"]
    row = F.struct(*names).alias("row")
    lines = F.split(F.col(f"row.`{text_col}`"), "\n")
    joined = (
        pages.select(row, F.col(site_col).alias("site")).join(common, "site", "left")
        .withColumn("lines", lines)
        # The few common lines that this page has.
        .withColumn("hit", F.when(F.col("common").isNotNull(),
                                  F.array_intersect(F.transform("lines", _key), "common")).otherwise(
            F.array().cast("array<bigint>")))
        .withColumn("frame", F.when(F.col("copied").isNull(), F.col("hit")).otherwise(F.array_except("hit", "copied")))
        .withColumn("rest", _without(F.col("lines"), F.col("hit")))
        .withColumn("kept", _without(F.col("lines"), F.col("frame")))
        .withColumn("left", F.array_join("kept", "\n"))
        .withColumn("framed", F.col("left").rlike("[^\\x20\\x09-\\x0D]")))
    cleaned = F.when(F.col("framed"), F.col("left")).otherwise(F.col(f"row.`{text_col}`"))
    n = F.size("lines") - F.size("rest")
    return joined.select(
        *[(cleaned if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in names],
        F.when(F.col("lines").isNotNull(), F.struct(
            F.size("lines").alias("lines"), n.alias("boilerplate"),
            F.when(F.col("framed"), F.size("lines") - F.size("kept")).otherwise(F.lit(0)).alias("dropped"))).alias("site_lines"))
