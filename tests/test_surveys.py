"""Survey reshaping against reference SQL, plus hand-worked sheets."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from railyard.plans import surveys as S
from railyard.sources.schemas import SURVEY_CELLS
from railyard.sources.tables import Tables
from tests.compare import assert_same_rows

CASES = [
    ("index", S.survey_sheet_index, S.SURVEY_SHEET_INDEX_SQL),
    ("od", S.survey_od, S.SURVEY_OD_SQL),
    ("line", S.survey_line_transfers, S.SURVEY_LINE_TRANSFERS_SQL),
    ("mode", S.survey_mode_transfers, S.SURVEY_MODE_TRANSFERS_SQL),
    ("flow", lambda c: S.fact_stop_flow(S.survey_od(c)), S.FACT_STOP_FLOW_SQL),
    ("load", lambda c: S.survey_cluster_load(S.survey_od(c)), S.SURVEY_CLUSTER_LOAD_SQL),
    ("margin", S.survey_margin_check, S.SURVEY_MARGIN_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, dataset, name, job, sql):
    folder, con = dataset
    assert_same_rows(job(Tables(spark, folder).survey_cells), con, sql)


def test_time_bands_of_worked_labels(spark):
    # Made-up bands, one of each part of the day; ALL and null are none.
    labels = ["19H00-21H00", "06H00-07H29", "07H00-09H00", None, "ALL", "12H00-13H00", "16H00-18H00", "07H00-09H00"]
    bands = S.dim_time(spark.createDataFrame([(x,) for x in labels], "timelaps string"))
    assert sorted(map(tuple, bands.collect())) == [
        (1, "06H00-07H29", "06:00:00", "07:29:00", "NUIT"), (2, "07H00-09H00", "07:00:00", "09:00:00", "MATIN"),
        (3, "12H00-13H00", "12:00:00", "13:00:00", "MIDI"), (4, "16H00-18H00", "16:00:00", "18:00:00", "APRES-MIDI"),
        (5, "19H00-21H00", "19:00:00", "21:00:00", "SOIR")]


def test_passengers_by_day_part_equal_a_plain_recount(spark, dataset):
    cells = Tables(spark, dataset[0]).survey_cells
    od, bands = S.survey_od(cells), S.dim_time(S.survey_mode_transfers(cells))
    part = {b.timelaps_label: b.hour_class for b in bands.collect()}
    want = defaultdict(lambda: [0.0, 0])
    for r in od.collect():
        if r.timelaps in part:
            held = want[r.line, r.line_direction, r.goal, part[r.timelaps]]
            held[0] += r.passengers_count or 0
            held[1] += 1
    got = {tuple(r)[:4]: list(r)[4:] for r in S.od_by_hour_class(od, bands).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def _cells(spark, sheets: dict[str, list[list]], toc: list[str], file="enquetes/X.xlsx"):
    rows = [(file, "SOMMAIRE", i, 0, name) for i, name in enumerate(toc)]
    for sheet, grid in sheets.items():
        for r, line in enumerate(grid):
            for c, v in enumerate(line):
                if v is not None:
                    rows.append((file, sheet, r, c, v))
    return spark.createDataFrame(rows, SURVEY_CELLS)


def _md(header_row, grid):
    return [[None]] * header_row + grid


def test_worked_matrix(spark):
    # Made-up sheet: headers A, B, Total; rows A: blank, 5, 5; B: blank, blank, 0.
    grid = _md(6, [["Matrice montée / descente", "A", "B", "Total"],
                   ["A", None, "5", "5"], ["B", None, None, "0"], ["Total", "0", "5", "5"]])
    cells = _cells(spark, {"MD": grid}, ["MD"])
    got = {(r.up_cluster_name, r.down_cluster_name, r.passengers_count, r.line)
           for r in S.survey_od(cells).collect()}
    assert got == {("A", "B", 5.0, "X"), ("B", "A", 0.0, "X")}


def test_sheet_names(spark):
    names = ["MD", "MD-S1-PPM", "MLIG-MOTIFOD1-Pcm", "MD-PPM-PPS", "MD-PPM-S1", "MD-S2-PPM-MOTIFOD1"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.way, r.timelaps, r.goal)
           for r in df.select("name", *S.decode_sheet_name(F.col("name"))).collect()}
    assert got == {"MD": (None, None, None), "MD-S1-PPM": ("S1", "PPM", None),
                   "MLIG-MOTIFOD1-Pcm": (None, "Pcm", "MOTIFOD1"), "MD-PPM-PPS": (None, "PPS", None),
                   "MD-PPM-S1": (None, "PPM", None), "MD-S2-PPM-MOTIFOD1": ("S2", None, None)}


def test_missing_sheet_raises(spark):
    cells = _cells(spark, {"MD": _md(6, [["x", "A"], ["A", "1"]])}, ["MD", "MLIG-PPM"])
    with pytest.raises(Exception, match="missing"):
        S.survey_sheet_index(cells).collect()


def test_mode_sheets_up_down(spark):
    grid = [[None]] * 4 + [["Montée par mode amont", "Tram", "Total général"], ["A", "3", "3"]]
    cells = _cells(spark, {"MMOD": grid}, ["MMOD"])
    assert {r.up_down for r in S.survey_mode_transfers(cells).collect()} == {"down"}
    assert {r.up_down for r in S.survey_mode_transfers(cells, fixed=True).collect()} == {"up"}


def test_unpivot_keeps_sum(spark, dataset):
    """Reshaping keeps every kept cell: passengers equal a plain pandas sum over the sheets."""
    folder, _ = dataset
    cells = Tables(spark, folder).survey_cells
    frame = cells.toPandas()
    frame = frame[frame.value.notna() & (frame.value != "")]
    index = S.survey_sheet_index(cells).filter(F.col("typology") == "MD").toPandas()
    expected = 0.0
    for _, sheet in index.iterrows():
        part = frame[(frame.file == sheet.file) & (frame.sheet == sheet.sheet)]
        margins = S.MD_MARGIN_NO_WAY if sheet.way is None else S.MD_MARGIN_WITH_WAY
        headers = {r.col: r.value for r in part[(part.row == 6) & (part.col >= 1)].itertuples()
                   if r.value not in margins}
        labels = {r.row: r.value for r in part[(part.row > 6) & (part.col == 0)].itertuples()
                  if "Total" not in r.value}
        for r in part[(part.row > 6) & (part.col >= 1)].itertuples():
            if r.row in labels and r.col in headers and labels[r.row] != headers[r.col]:
                expected += float(r.value)
    total = S.survey_od(cells).agg(F.sum("passengers_count")).first()[0] or 0.0
    assert abs(total - expected) < 1e-6


def test_worked_margin_check(spark):
    # Made-up transfer sheet: one row whose printed total is wrong, one that agrees.
    grid = [[None]] * 4 + [["Montée par ligne amont", "1", "2", "Total général"],
                           ["A", "3", None, "3"], ["B", "1", "1", "5"], ["Total général", "4", "1", "8"]]
    cells = _cells(spark, {"MLIG": grid}, ["MLIG"])
    rows = [(r.line, r.sheet, r.row, r.row_label, r.margin, r.cells_sum)
            for r in S.survey_margin_check(cells).collect()]
    assert rows == [("X", "MLIG", 6, "B", 5.0, 2.0)]


def test_worked_load_and_day_parts(spark):
    """Made-up flows of one line: boardings, alightings and their day part."""
    flows = [("A", "B", 3.0, "ALL", "07H00-09H00", "ALL", "L"), ("B", "A", 2.0, "ALL", "07H00-09H00", "ALL", "L"),
             ("A", "C", 1.0, "ALL", "ALL", "ALL", "L")]
    od = spark.createDataFrame(flows, "up_cluster_name string, down_cluster_name string, passengers_count double, "
                                      "line_direction string, timelaps string, goal string, line string")
    load = {(r.timelaps, r.cluster_name): (r.boardings, r.alightings) for r in S.survey_cluster_load(od).collect()}
    assert load == {("07H00-09H00", "A"): (3.0, 2.0), ("07H00-09H00", "B"): (2.0, 3.0), ("ALL", "A"): (1.0, 0.0), ("ALL", "C"): (0.0, 1.0)}
    bands = spark.createDataFrame([("07H00-09H00", "made up")], "timelaps_label string, hour_class string")
    assert [(r.hour_class, r.passengers) for r in S.od_by_hour_class(od, bands).collect()] == [("made up", 5.0)]


def test_sections_of_a_sheet_without_data_rows(spark):
    cells = _cells(spark, {"MD": _md(6, [["x", "A", "B", "C", "Total"]])}, ["MD"])  # made-up sheet
    got = [(r.position, r.from_cluster, r.to_cluster, r.passengers) for r in S.survey_section_load(cells).collect()]
    assert sorted(got) == [(0, "A", "B", 0.0), (1, "B", "C", 0.0)]


def test_fitted_matrices_agree_with_their_margins(spark, dataset):
    cells = Tables(spark, dataset[0]).survey_cells
    held = {(r.file, r.sheet, r.row, r.col): float(r.value) for r in cells.collect()
            if r.row > 6 and r.col > 0 and r.value and r.sheet.startswith("MD")}
    sheets = defaultdict(list)
    for r in S.survey_matrix_fit(cells).collect():
        assert r.surveyed == held.get((r.file, r.sheet, r.row, r.col), 0.0)
        sheets[r.file, r.sheet].append(r)
    assert sheets
    boarding = {(r.file, r.sheet): r.col for r in cells.where("row = 6 and value in ('Total', 'Montées')").orderBy(F.desc("col")).collect()}
    for key, fitted in sheets.items():
        rows = defaultdict(float)
        for r in fitted:
            rows[r.row] += r.passengers
        agrees = all(abs(n - held.get((*key, row, boarding[key]), 0.0)) <= 1e-4 * held.get((*key, row, boarding[key]), 0.0)
                     for row, n in rows.items())
        assert {r.fits for r in fitted} == {agrees}


def test_worked_matrix_fit(spark):
    # Made-up sheets: one that fits by doubling its second row, and two without a usable margin.
    head = ["x", "A", "B", "Total"]
    fits = _md(6, [head, ["A", "1", "1", "2"], ["B", "1", "1", "4"], ["C", None, None, None], ["Total", "6", "6", None]])
    cells = _cells(spark, {"MD": fits, "MD-PPM": _md(6, [head, ["A", "1", "1", "2"]]),
                           "MD-PPS": _md(6, [head, ["A", "1", "1", "0"], ["Total", "1", "1", "2"]])}, ["MD", "MD-PPM", "MD-PPS", "MD"])
    got = {(r.sheet, r.up_cluster_name, r.down_cluster_name): (round(r.passengers, 6), r.fits) for r in S.survey_matrix_fit(cells).collect()}
    assert got == {("MD", up, down): (n, True) for up, n in (("A", 1.0), ("B", 2.0), ("C", 0.0)) for down in "AB"}


def test_segments_against_all_published_values(spark, dataset):
    od = S.survey_od(Tables(spark, dataset[0]).survey_cells)
    segments = defaultdict(lambda: defaultdict(float))
    for r in od.collect():
        up, down = r.up_cluster_name.strip(" ").upper(), r.down_cluster_name.strip(" ").upper()
        if up != down:
            segments[r.line, r.line_direction, r.timelaps, r.goal][up, down] += r.passengers_count
    want = {}
    for segment, flows in segments.items():
        for i, (name, n) in enumerate((("line_direction", 2), ("timelaps", 8), ("goal", 8)), 1):
            parts = [f for s, f in segments.items() if segment[i] == "ALL" != s[i] and s[:i] + s[i + 1:] == segment[:i] + segment[i + 1:]]
            for pair in {*flows, *[p for f in parts for p in f]} if parts else ():
                total, value = sum(f.get(pair, 0.0) for f in parts), flows.get(pair, 0.0)
                if total - value > 0.005 or (value - total > 0.005 and len(parts) == n):
                    want[(*segment, name, *pair)] = (pytest.approx(value), len(parts), pytest.approx(total))
    got = S.survey_segment_check(od).collect()
    assert len(got) == len(want) and {tuple(r)[:7]: tuple(r)[7:] for r in got} == want


def test_cells_landed_twice_count_once(spark):
    # Made-up sheets; one cell comes once filled and once blank, another with two values.
    md = _md(6, [["", "A", "B", "Total"], ["A", None, "5", "5"], ["B", "2", None, "2"], ["Total", "2", "5", "7"]])
    mode = _md(4, [["", "Bus", "Total général"], ["A", "3", "3"]])
    sheets = {"MD": md, "MMOD-PPM": mode}
    once = _cells(spark, sheets, list(sheets))
    again = once.where("sheet != 'SOMMAIRE'").unionByName(
        spark.createDataFrame([("enquetes/X.xlsx", "MD", 7, 2, ""), ("enquetes/X.xlsx", "MD", 8, 1, "1")], SURVEY_CELLS))
    cells = once.unionByName(again)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert {(r.up_cluster_name, r.down_cluster_name, r.passengers_count) for r in S.survey_od(cells).collect()} == {
        ("A", "B", 5.0), ("B", "A", 2.0)}
    for job in (S.survey_od, S.survey_mode_transfers, S.survey_margin_check, S.survey_section_load, S.survey_matrix_fit,
                lambda c: S.dim_time(S.survey_mode_transfers(c))):
        assert rows(job(cells)) == rows(job(once))
