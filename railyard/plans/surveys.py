"""Ridership survey workbooks, held as a cell table, reshaped into long passenger tables.

A workbook is one surveyed line; its ``SOMMAIRE`` sheet indexes the sheets to
read.  Sheet names encode a typology (``MD`` boarding-by-alighting matrix,
``MLIG``/``DLIG`` transfers by connecting line, ``MMOD``/``DMOD`` transfers by
connecting mode) and optionally a direction, a time band and a trip purpose.

Everything runs on the cell table ``(file, sheet, row, col, value)`` with joins
and filters: header cells name the value columns, label cells the data rows,
and the dense row-by-column grid is formed by an equi-join on the sheet, so
blank cells come back as 0.  A very large sheet is split by adaptive
execution's skew-join handling rather than held by one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.ids import file_stem
from railyard.functions.lookups import (PURPOSES, SURVEY_TYPOLOGIES, TIME_BANDS, WAYS,
                                        band_label, day_part, purpose_label)

INDEX_SHEET = "SOMMAIRE"
MD_HEADER_ROW = 6
OTHER_HEADER_ROW = 4
MD_MARGIN_NO_WAY = ["Total"]
MD_MARGIN_WITH_WAY = ["Montées", "Descentes", "Charge"]
TRANSFER_MARGIN = ["Total général"]
TOTAL_HEADERS = ["Total", "Total général"]
ALL = "ALL"


def _blank(value: Column) -> Column:
    return value.isNull() | (value == "")


def decode_sheet_name(name: Column) -> list[Column]:
    """``TYPOLOGY[-TOKEN...]`` to typology, way, time band and purpose codes.

    Part 2 exists with two or more parts; part 3 counts only with exactly
    three parts.  A way comes from part 2 only; band and purpose come from
    part 3, else part 2.  Unknown tokens are ignored.
    """
    parts = F.split(name, "-")
    n = F.size(parts)
    part2 = F.when(n >= 2, F.get(parts, 1))
    part3 = F.when(n == 3, F.get(parts, 2))
    bands = F.array(*[F.lit(b) for b in TIME_BANDS])
    purposes = F.array(*[F.lit(p) for p in PURPOSES])
    ways = F.array(*[F.lit(w) for w in WAYS])

    def pick(options: Column) -> Column:
        return (F.when(F.array_contains(options, part3), part3)
                .when(F.array_contains(options, part2), part2))

    return [F.get(parts, 0).alias("typology"),
            F.when(F.array_contains(ways, part2), part2).alias("way"),
            pick(bands).alias("timelaps"), pick(purposes).alias("goal")]


def sheet_catalogue(cells: DataFrame) -> DataFrame:
    """Indexed sheets of known typology, one row per distinct sheet, with ``times_listed``.

    One aggregate over the cells both finds the index entries and records
    which sheets exist (map-side partial aggregation collapses the presence
    entries), so the cell table is scanned once.  A listed sheet missing from
    its workbook stops the job with an error when evaluated.
    """
    listed = (F.col("sheet") == INDEX_SHEET) & (F.col("col") == 0) & ~_blank(F.col("value"))
    entries = cells.select("file", F.explode(F.array(
        F.struct(F.col("sheet").alias("name"), F.lit(0).alias("listed")),
        F.when(listed, F.struct(F.col("value").alias("name"), F.lit(1).alias("listed")))))
        .alias("e")).filter(F.col("e").isNotNull())
    sheets = entries.groupBy("file", F.col("e.name").alias("sheet")).agg(
        F.sum("e.listed").alias("times_listed"),
        (F.min("e.listed") == 0).alias("_present"))
    decoded = (sheets.filter(F.col("times_listed") > 0)
               .select(file_stem(F.col("file")).alias("line"), "file", "sheet",
                       *decode_sheet_name(F.col("sheet")), "times_listed", "_present"))
    missing = F.raise_error(F.concat(F.lit("listed survey sheet missing from workbook: "),
                                     F.col("file"), F.lit(" / "), F.col("sheet")))
    return (decoded.filter(F.col("typology").isin(SURVEY_TYPOLOGIES))
            .filter(F.when(F.col("_present"), F.lit(True)).otherwise(missing.cast("boolean")))
            .drop("_present"))


def survey_sheet_index(cells: DataFrame) -> DataFrame:
    """Indexed sheets of known typology with their decoded segment; a sheet listed twice gives two rows."""
    return (sheet_catalogue(cells)
            .select("*", F.explode(F.array_repeat(F.lit(1), F.col("times_listed").cast("int"))))
            .select("line", "file", "sheet", "typology", "way", "timelaps", "goal"))


def _segment_tags() -> list[Column]:
    return [F.coalesce(F.col("way"), F.lit(ALL)).alias("line_direction"),
            F.coalesce(band_label(F.col("timelaps")), F.lit(ALL)).alias("timelaps"),
            F.coalesce(purpose_label(F.col("goal")), F.lit(ALL)).alias("goal")]


def _sheets(catalogue: DataFrame, typologies: list[str]) -> DataFrame:
    """Sheets of the given typologies with header row, margin names and segment tags."""
    md = F.col("typology") == "MD"
    margins = (F.when(md & F.col("way").isNull(), F.array(*[F.lit(m) for m in MD_MARGIN_NO_WAY]))
               .when(md, F.array(*[F.lit(m) for m in MD_MARGIN_WITH_WAY]))
               .otherwise(F.array(*[F.lit(m) for m in TRANSFER_MARGIN])))
    return (catalogue.filter(F.col("typology").isin(typologies))
            .select("file", "sheet", "line", "typology", *_segment_tags(), "times_listed",
                    F.when(md, F.lit(MD_HEADER_ROW)).otherwise(F.lit(OTHER_HEADER_ROW))
                    .alias("header_row"), margins.alias("margins")))


_TAGS = ["line", "typology", "line_direction", "timelaps", "goal", "times_listed"]


def _sheet_rows(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row per sheet row from the header on, its cells in a ``col -> value`` map (bounded by the sheet's width).

    A cell has one value. Workbooks landed twice, or two under one name, give a cell several
    times; the greatest text counts then, so a filled cell goes before a blank one.
    """
    per_row = ["file", "sheet", "row", "header_row", "margins", *_TAGS]
    located = cells.join(sheets, ["file", "sheet"]).filter(F.col("row") >= F.col("header_row"))
    # Both groupings use this partitioning.
    once = located.repartition("file", "sheet", "row").groupBy(*per_row, "col").agg(F.max("value").alias("value"))
    return once.groupBy(*per_row).agg(
        F.max(F.when(F.col("col") == 0, F.col("value"))).alias("label"),
        F.map_from_entries(F.collect_list(F.when(
            (F.col("col") >= 1) & ~_blank(F.col("value")),
            F.struct(F.col("col"), F.col("value"))))).alias("values"))


def _grid_rows(per_row: DataFrame, how: str = "inner") -> DataFrame:
    """Data rows of the sheets with their value columns, one row per sheet row.

    The header row is read from the same aggregate, so a row meets its sheet's
    headers by a join on the sheet, and blank cells are found by map lookups inside
    the row.  Returns the sheet tags plus ``file, sheet, row, label, headers,
    total_col, boardings_col, values``; with ``how="left"`` also one row without
    label and values for each sheet that has headers only.
    """
    entries = F.map_entries("values")
    first_col = lambda test: F.array_min(F.transform(F.filter(entries, test), lambda e: e["key"]))
    header_rows = per_row.filter(F.col("row") == F.col("header_row")).select(
        "file", "sheet", *_TAGS,
        F.sort_array(F.filter(
            F.transform(entries, lambda e: F.struct(e["key"].alias("col"), e["value"].alias("header"))),
            lambda h: ~F.array_contains(F.col("margins"), h["header"]))).alias("headers"),
        first_col(lambda e: e["value"].isin(TOTAL_HEADERS)).alias("total_col"),
        # The first margin of a matrix holds the boardings.
        first_col(lambda e: e["value"] == F.get("margins", 0)).alias("boardings_col"))
    data_rows = per_row.filter((F.col("row") > F.col("header_row")) & ~_blank(F.col("label"))
                               & ~F.col("label").contains("Total"))
    return header_rows.join(data_rows.select("file", "sheet", "row", "label", "values"), ["file", "sheet"], how)


def _number(text: Column) -> Column:
    return F.coalesce(F.when(~_blank(text), text.cast("double")), F.lit(0.0))


def _grid(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Dense (data row x value column) grid with tags; blank cells are 0.

    A sheet listed twice in its index yields its rows twice.
    """
    rows = _grid_rows(_sheet_rows(cells, sheets))
    cell = rows.select("*", F.explode("headers").alias("h"))
    return cell.select(
        *_TAGS, "file", "sheet", "row", "label", F.col("h.col").alias("col"),
        F.col("h.header").alias("header"),
        _number(F.try_element_at(F.col("values"), F.col("h.col"))).alias("number"),
        F.explode(F.array_repeat(F.lit(1), F.col("times_listed").cast("int"))).alias("_copy"))


def survey_od(cells: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Boarding-by-alighting passengers per line and segment, without totals or diagonal."""
    catalogue = sheet_catalogue(cells) if catalogue is None else catalogue
    rows = _grid(cells, _sheets(catalogue, ["MD"]))
    return (rows.filter(F.col("label") != F.col("header"))
            .select(F.col("label").alias("up_cluster_name"),
                    F.col("header").alias("down_cluster_name"),
                    F.col("number").alias("passengers_count"),
                    "line_direction", "timelaps", "goal", "line"))


def _transfers(cells: DataFrame, catalogue: DataFrame, typologies: list[str], target: str,
               up_down: Column) -> DataFrame:
    rows = _grid(cells, _sheets(catalogue, typologies))
    return rows.select(F.col("label").alias("cluster_name"), F.col("header").alias(target),
                       F.col("number").alias("passengers_count"), up_down.alias("up_down"),
                       "line_direction", "timelaps", "goal", "line")


def survey_line_transfers(cells: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Passengers per cluster by connecting line; ``MLIG`` boardings are up, ``DLIG`` down."""
    catalogue = sheet_catalogue(cells) if catalogue is None else catalogue
    up_down = F.when(F.col("typology") == "MLIG", F.lit("up")).otherwise(F.lit("down"))
    return _transfers(cells, catalogue, ["MLIG", "DLIG"], "target_line", up_down)


def survey_mode_transfers(cells: DataFrame, catalogue: DataFrame | None = None,
                          fixed: bool = False) -> DataFrame:
    """Passengers per cluster by connecting mode.

    As published, every row is ``down``, mode boardings included;
    ``fixed=True`` marks ``MMOD`` rows ``up``.
    """
    catalogue = sheet_catalogue(cells) if catalogue is None else catalogue
    up_down = (F.when(F.col("typology") == "MMOD", F.lit("up")).otherwise(F.lit("down"))
               if fixed else F.lit("down"))
    return _transfers(cells, catalogue, ["MMOD", "DMOD"], "target_mode", up_down)


def fact_stop_flow(od: DataFrame) -> DataFrame:
    """Origin-destination flows of surveyed trip purposes; nothing aggregated."""
    return od.filter(F.col("goal").isNotNull() & (F.col("goal") != ALL))


def survey_cluster_load(od: DataFrame) -> DataFrame:
    """Boardings and alightings per cluster, line and segment (segments kept apart)."""
    seg = ["line", "line_direction", "timelaps", "goal"]
    ends = od.select(*seg, F.explode(F.array(
        F.struct(F.col("up_cluster_name").alias("cluster_name"),
                 F.col("passengers_count").alias("boardings"), F.lit(0.0).alias("alightings")),
        F.struct(F.col("down_cluster_name").alias("cluster_name"), F.lit(0.0).alias("boardings"),
                 F.col("passengers_count").alias("alightings")))).alias("e"))
    return (ends.select(*seg, "e.*").groupBy(*seg, "cluster_name")
            .agg(F.sum("boardings").alias("boardings"), F.sum("alightings").alias("alightings")))


def survey_margin_check(cells: DataFrame, catalogue: DataFrame | None = None,
                        tolerance: float = 0.005) -> DataFrame:
    """Data rows whose printed total differs from the sum of their cells.

    The row sum is computed inside each row from its value map; no
    row-by-column grid is formed.  A sheet listed twice is checked once.
    """
    catalogue = sheet_catalogue(cells) if catalogue is None else catalogue
    rows = _grid_rows(_sheet_rows(cells, _sheets(catalogue, SURVEY_TYPOLOGIES))).filter(
        F.col("total_col").isNotNull())
    numbers = F.transform("headers", lambda h: _number(F.try_element_at(F.col("values"), h["col"])))
    cells_sum = F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
    margin = _number(F.try_element_at(F.col("values"), F.col("total_col")))
    return (rows.select(file_stem(F.col("file")).alias("line"), "sheet", "row",
                        F.col("label").alias("row_label"), margin.alias("margin"),
                        cells_sum.alias("cells_sum"))
            .filter(F.abs(F.col("margin") - F.col("cells_sum")) > tolerance))


def survey_section_load(cells: DataFrame) -> DataFrame:
    """Passengers on board between neighbouring clusters of each surveyed sheet.

    A sheet's places are its columns; names match whatever their case and blanks around
    them. A cell's passengers ride over every section between its two places. A sheet
    without data rows has empty sections.
    """
    key = lambda name: F.lower(F.trim(name))
    names = F.transform("headers", lambda h: key(h["header"]))
    rows = (_grid_rows(_sheet_rows(cells, _sheets(sheet_catalogue(cells), ["MD"])), how="left")
            .withColumn("names", names).withColumn("places", F.array_distinct("names"))
            .withColumn("own", F.array_position("places", key(F.col("label"))).cast("int")))
    # Places are numbered from 1 here, as array positions are.
    riding = F.transform("headers", lambda h: F.struct(
        F.array_position("places", key(h["header"])).cast("int").alias("other"),
        _number(F.try_element_at(F.col("values"), h["col"])).alias("n")))
    section = lambda p: F.aggregate(F.filter("riding", lambda r: (F.least("own", r["other"]) <= p) & (F.greatest("own", r["other"]) > p)),
                                    F.lit(0.0), lambda total, r: total + r["n"])
    text = lambda p: F.element_at("headers", F.array_position("names", F.element_at("places", p)).cast("int"))["header"]
    loads = rows.withColumn("riding", riding).where(F.size("places") > 1).select(
        "file", "sheet", "line", "line_direction", "timelaps", "goal",
        F.inline(F.transform(F.sequence(F.lit(1), F.size("places") - 1), lambda p: F.struct(
            (p - 1).alias("position"), text(p).alias("from_cluster"), text(p + 1).alias("to_cluster"),
            F.when(F.col("own") > 0, section(p)).otherwise(F.lit(0.0)).alias("n")))))
    return loads.groupBy("file", "sheet", "line", "line_direction", "timelaps", "goal", "position", "from_cluster",
                         "to_cluster").agg(F.sum("n").alias("passengers"))


def survey_matrix_fit(cells: DataFrame, rounds: int = 200, tolerance: float = 1e-4) -> DataFrame:
    """Survey matrices scaled until rows add up to the printed boardings and columns to the alightings.

    Rows and columns are scaled in turn, at most ``rounds`` times, until every row is
    within ``tolerance`` of its boardings; ``fits`` says whether they all are. Alightings
    are first scaled to the total of the boardings. Sheets without either margin are left
    out. A task fits one sheet at a time: a line's clusters by a line's clusters.
    """
    per_row = _sheet_rows(cells, _sheets(sheet_catalogue(cells), ["MD"]))
    closing = (per_row.where((F.col("row") > F.col("header_row")) & F.col("label").contains("Total"))
               .groupBy("file", "sheet").agg(F.min_by("values", "row").alias("totals")))
    numbers = lambda held: F.transform("headers", lambda h: _number(F.try_element_at(held, h["col"])))
    rows = _grid_rows(per_row).where("boardings_col is not null").join(closing, ["file", "sheet"]).select(
        "file", "sheet", "row", F.col("label").alias("up_cluster_name"), F.col("headers.col").alias("cols"),
        F.col("headers.header").alias("names"), numbers(F.col("values")).alias("surveyed"),
        _number(F.try_element_at("values", F.col("boardings_col"))).alias("boardings"),
        numbers(F.col("totals")).alias("alightings"))

    def fit(sheet: pd.DataFrame) -> pd.DataFrame:
        matrix, boardings, alightings = np.vstack(sheet.surveyed), sheet.boardings.to_numpy(), sheet.alightings.iloc[0]
        if not boardings.sum() or not alightings.sum():
            return sheet.iloc[:0].assign(passengers=None, fits=None)
        alightings = alightings * (boardings.sum() / alightings.sum())
        scale = lambda wanted, sums: np.divide(wanted, sums, out=np.ones_like(sums), where=sums != 0)
        for _ in range(rounds):
            matrix = matrix * scale(boardings, matrix.sum(axis=1))[:, None]
            matrix = matrix * scale(alightings, matrix.sum(axis=0))
            fits = bool((np.abs(matrix.sum(axis=1) - boardings) <= tolerance * boardings).all())
            if fits:
                break
        return sheet.assign(passengers=list(matrix), fits=fits)

    schema = ("file string, sheet string, row int, up_cluster_name string, cols array<int>, names array<string>, "
              "surveyed array<double>, boardings double, alightings array<double>, passengers array<double>, fits boolean")
    return rows.groupBy("file", "sheet").applyInPandas(fit, schema).select(
        "file", "sheet", "row", "up_cluster_name", "fits", F.inline(F.arrays_zip("cols", "names", "surveyed", "passengers"))
    ).select("file", "sheet", "row", F.col("cols").alias("col"), "up_cluster_name", F.col("names").alias("down_cluster_name"),
             "surveyed", "passengers", "fits")


def survey_segment_check(od: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Published values for all directions, bands or purposes that disagree with the sum of their segments.

    Each flow is counted once per label: as published where the label is ALL, else as a
    part of that. Parts that add up to less count only if no segment is missing.
    """
    labels = {"line_direction": len(WAYS), "timelaps": len(TIME_BANDS), "goal": len(PURPOSES)}
    pair = ["up_cluster_name", "down_cluster_name"]
    named = od.select("line", *labels, "passengers_count", *[F.upper(F.trim(c)).alias(c) for c in pair]).where(
        "up_cluster_name <> down_cluster_name")
    whole = ["line", *labels, "dimension"]
    # Each row under the segment that has ALL in place of one label; ``part`` keeps that label.
    under = named.select("line", *pair, "passengers_count", F.inline(F.array(*[F.struct(
        *[(F.lit(ALL) if c == d else F.col(c)).alias(c) for c in labels], F.lit(d).alias("dimension"),
        F.when(F.col(d) != ALL, F.col(d)).alias("part")) for d in labels])))
    segments = under.groupBy(*whole).agg(
        F.max(F.col("part").isNull()).alias("is_published"), F.count_distinct("part").cast("int").alias("parts"))
    sums = under.groupBy(*whole, *pair).agg(*[
        F.coalesce(F.sum(F.when(test, F.col("passengers_count"))), F.lit(0.0)).alias(name)
        for name, test in (("published", F.col("part").isNull()), ("parts_sum", F.col("part").isNotNull()))])
    all_parts = F.col("parts") == F.create_map(*[F.lit(x) for item in labels.items() for x in item])[F.col("dimension")]
    more = F.col("parts_sum") - F.col("published")
    return (sums.join(segments.where("is_published and parts > 0"), whole)
            .where((more > tolerance) | (all_parts & (more < -tolerance)))
            .select(*whole, *pair, "published", "parts", "parts_sum"))


def _band_bound(label: Column, part: int) -> Column:
    return F.concat(F.regexp_replace(F.split_part(label, F.lit("-"), F.lit(part)), "H", ":"),
                    F.lit(":00"))


def dim_time(mode_transfers: DataFrame) -> DataFrame:
    """Time bands seen in the mode-transfer sheets, with bounds, day part and id.

    Ids number the labels in text order, so they shift when a band is absent.
    The label set is bounded by the band code list, so the final ordering
    window is tiny.
    """
    labels = (mode_transfers.filter(F.col("timelaps").isNotNull() & (F.col("timelaps") != ALL))
              .select(F.col("timelaps").alias("timelaps_label")).distinct())
    bands = labels.select("timelaps_label", _band_bound(F.col("timelaps_label"), 1).alias("start_hour"),
                          _band_bound(F.col("timelaps_label"), 2).alias("end_hour"))
    return bands.select(
        F.row_number().over(Window.orderBy("timelaps_label")).cast("int").alias("timelaps_id"),
        "timelaps_label", "start_hour", "end_hour", day_part(F.col("end_hour")).alias("hour_class"))


def od_by_hour_class(od: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Surveyed passengers per line, direction, purpose and day part."""
    bands = F.broadcast(time_dim.select(F.col("timelaps_label").alias("timelaps"), "hour_class"))
    return (od.join(bands, "timelaps")
            .groupBy("line", "line_direction", "goal", "hour_class")
            .agg(F.sum("passengers_count").alias("passengers"), F.count("*").alias("cells")))


# Reference SQL (DuckDB dialect) used by the tests, built from the same lookup
# values as the jobs above.

def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_map(column: str, mapping: dict) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {column} {cases} END"


SURVEY_SHEET_INDEX_SQL = f"""
WITH toc AS (SELECT file, value AS sheet FROM survey_cells
             WHERE sheet = '{INDEX_SHEET}' AND col = 0 AND value IS NOT NULL AND value <> ''),
e AS (SELECT file, sheet, string_split(sheet, '-') AS p FROM toc),
d AS (SELECT file, sheet, p[1] AS typology,
             CASE WHEN len(p) >= 2 THEN p[2] END AS part2,
             CASE WHEN len(p) = 3 THEN p[3] END AS part3 FROM e)
SELECT split_part(regexp_replace(file, '^.*/', ''), '.', 1) AS line, file, sheet, typology,
       CASE WHEN part2 IN ({_sql_list(WAYS)}) THEN part2 END AS way,
       CASE WHEN part3 IN ({_sql_list(TIME_BANDS)}) THEN part3
            WHEN part2 IN ({_sql_list(TIME_BANDS)}) THEN part2 END AS timelaps,
       CASE WHEN part3 IN ({_sql_list(PURPOSES)}) THEN part3
            WHEN part2 IN ({_sql_list(PURPOSES)}) THEN part2 END AS goal
FROM d WHERE typology IN ({_sql_list(SURVEY_TYPOLOGIES)})
"""


def _grid_sql(typologies: list[str]) -> str:
    margins = (f"CASE WHEN sh.typology = 'MD' AND sh.way IS NULL "
               f"THEN c.value IN ({_sql_list(MD_MARGIN_NO_WAY)}) "
               f"WHEN sh.typology = 'MD' THEN c.value IN ({_sql_list(MD_MARGIN_WITH_WAY)}) "
               f"ELSE c.value IN ({_sql_list(TRANSFER_MARGIN)}) END")
    return f"""
idx AS ({SURVEY_SHEET_INDEX_SQL}),
cells AS (SELECT file, sheet, row, col, max(value) AS value FROM survey_cells GROUP BY ALL),
sh AS (SELECT DISTINCT file, sheet, typology, way,
              CASE WHEN typology = 'MD' THEN {MD_HEADER_ROW} ELSE {OTHER_HEADER_ROW} END AS hr
       FROM idx WHERE typology IN ({_sql_list(typologies)})),
hdr AS (SELECT c.file, c.sheet, c.col, c.value AS header
        FROM cells c JOIN sh USING (file, sheet)
        WHERE c.row = sh.hr AND c.col >= 1 AND c.value IS NOT NULL AND c.value <> ''
          AND NOT ({margins})),
lab AS (SELECT c.file, c.sheet, c.row, c.value AS label
        FROM cells c JOIN sh USING (file, sheet)
        WHERE c.row > sh.hr AND c.col = 0 AND c.value IS NOT NULL AND c.value <> ''
          AND NOT contains(c.value, 'Total')),
g AS (SELECT l.file, l.sheet, l.row, l.label, h.col, h.header,
             coalesce(CAST(nullif(v.value, '') AS DOUBLE), 0.0) AS n
      FROM lab l JOIN hdr h USING (file, sheet)
      LEFT JOIN cells v ON v.file = l.file AND v.sheet = l.sheet AND v.row = l.row
                              AND v.col = h.col),
tagged AS (
  SELECT g.*, i.line, i.typology, coalesce(i.way, 'ALL') AS line_direction,
         coalesce({_sql_map('i.timelaps', TIME_BANDS)}, 'ALL') AS timelaps,
         coalesce({_sql_map('i.goal', PURPOSES)}, 'ALL') AS goal
  FROM g JOIN idx i ON i.file = g.file AND i.sheet = g.sheet
  WHERE i.typology IN ({_sql_list(typologies)}))"""


SURVEY_OD_SQL = f"""
WITH {_grid_sql(['MD'])}
SELECT label AS up_cluster_name, header AS down_cluster_name, n AS passengers_count,
       line_direction, timelaps, goal, line
FROM tagged WHERE label <> header
"""

SURVEY_LINE_TRANSFERS_SQL = f"""
WITH {_grid_sql(['MLIG', 'DLIG'])}
SELECT label AS cluster_name, header AS target_line, n AS passengers_count,
       CASE WHEN typology = 'MLIG' THEN 'up' ELSE 'down' END AS up_down,
       line_direction, timelaps, goal, line
FROM tagged
"""

SURVEY_MODE_TRANSFERS_SQL = f"""
WITH {_grid_sql(['MMOD', 'DMOD'])}
SELECT label AS cluster_name, header AS target_mode, n AS passengers_count, 'down' AS up_down,
       line_direction, timelaps, goal, line
FROM tagged
"""

FACT_STOP_FLOW_SQL = f"SELECT * FROM ({SURVEY_OD_SQL}) WHERE goal <> 'ALL'"

SURVEY_CLUSTER_LOAD_SQL = f"""
WITH od AS ({SURVEY_OD_SQL}),
e AS (SELECT line, line_direction, timelaps, goal, up_cluster_name AS cluster_name,
             passengers_count AS b, 0.0 AS a FROM od
      UNION ALL
      SELECT line, line_direction, timelaps, goal, down_cluster_name, 0.0, passengers_count FROM od)
SELECT line, line_direction, timelaps, goal, cluster_name, sum(b) AS boardings,
       sum(a) AS alightings
FROM e GROUP BY ALL
"""

SURVEY_MARGIN_CHECK_SQL = f"""
WITH {_grid_sql(SURVEY_TYPOLOGIES)},
sums AS (SELECT file, sheet, row, label, sum(n) AS cells_sum FROM g GROUP BY ALL),
tc AS (SELECT c.file, c.sheet, min(c.col) AS col FROM cells c JOIN sh USING (file, sheet)
       WHERE c.row = sh.hr AND c.col >= 1 AND c.value IN ({_sql_list(TOTAL_HEADERS)})
       GROUP BY c.file, c.sheet),
m AS (SELECT s.*, coalesce(CAST(nullif(v.value, '') AS DOUBLE), 0.0) AS margin
      FROM sums s JOIN tc USING (file, sheet)
      LEFT JOIN cells v ON v.file = s.file AND v.sheet = s.sheet AND v.row = s.row
                              AND v.col = tc.col)
SELECT split_part(regexp_replace(file, '^.*/', ''), '.', 1) AS line, sheet, row,
       label AS row_label, margin, cells_sum
FROM m WHERE abs(margin - cells_sum) > 0.005
"""
