"""Sources and sinks: round trips in fresh folders, injected transports, no servers."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from railyard.plans import surveys
from railyard.plans.warehouse import survey_ingest_workbooks
from railyard.sources import csv_io
from railyard.sources.tables import Tables
from railyard.sources.workbooks import read_workbooks
from tests.conftest import data_dir
from tests.xlsx import write_xlsx


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_seed_load_round_trip(spark, scratch_dir):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    for name in csv_io.SEED_TABLES:
        csv_io.write_csv(getattr(t, name), f"{scratch_dir}/exports/{name}.csv")
    counts = {r.table_name: r.rows for r in
              csv_io.seed_load(spark, f"{scratch_dir}/exports", f"{scratch_dir}/raw").collect()}
    for name in csv_io.SEED_TABLES:
        source = getattr(t, name)
        assert counts[name] == source.count()
        loaded = spark.read.parquet(f"{scratch_dir}/raw/{name}")
        assert loaded.schema == source.schema
        assert _rows(loaded) == _rows(source), name


def test_append_csv_keeps_one_header_per_file(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    csv_io.append_csv(df, f"{scratch_dir}/h")
    csv_io.append_csv(df, f"{scratch_dir}/h")
    back = csv_io.read_csv(spark, f"{scratch_dir}/h", df.schema)
    assert back.count() == 2


def test_partitioned_rerun_replaces_one_line(spark, scratch_dir):
    path = f"{scratch_dir}/p"
    first = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", 3.0)], "line string, v double")
    csv_io.write_partitioned(first, path)
    csv_io.write_partitioned(spark.createDataFrame([("A", 9.0)], "line string, v double"), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("line", "v").collect())
    assert got == [("A", 9.0), ("B", 3.0)]


def test_workbook_round_trip(spark, scratch_dir):
    folder = data_dir("sf0.001")
    cells = Tables(spark, folder).survey_cells.filter(F.col("value").isNotNull())
    books: dict[str, dict[str, dict]] = {}
    for r in cells.collect():
        books.setdefault(r.file, {}).setdefault(r.sheet, {})[(r.row, r.col)] = r.value
    out = os.path.join(scratch_dir, "enquetes")
    os.makedirs(out)
    for file, sheets in books.items():
        write_xlsx(os.path.join(out, os.path.basename(file)), sheets)
    back = read_workbooks(spark, scratch_dir, lines=[os.path.basename(f).split(".")[0] for f in books])

    def norm(df):
        return Counter((r.file, r.sheet, r.row, r.col,
                        float(r.value) if _is_number(r.value) else r.value) for r in df.collect())
    assert norm(back) == norm(cells)
    od = surveys.survey_od(back)
    assert od.count() == surveys.survey_od(cells).count()
    with pytest.raises(FileNotFoundError):
        read_workbooks(spark, out, lines=["NOPE"])


def _is_number(text: str) -> bool:
    try:
        float(text)
        return True
    except ValueError:
        return False


def _transport(url, headers, timeout):
    if url.endswith("/boom"):
        raise TimeoutError("slow")
    if url.endswith("/missing"):
        return 404, "<html>not found</html>"
    return 200, '["%s"]' % url.rsplit("/", 1)[-1]


def _docs(cluster_status=200):
    return {
        "lines": {"all": (200, '[{"id":"SEM:A","gtfsId":"SEM:A","shortName":"A","type":"TRAM"}]')},
        "clusters": {"SEM:A": (cluster_status, '[{"id":"c1","code":"SEM:X"},{"id":"c2","code":null}]')},
        "stops": {"SEM:A": (200, '[{"id":"SEM:0001","code":"0001","clusterGtfsId":"SEM:X"}]')},
        "cities": {"all": (200, '[{"ref_insee":"38185","commune":"Ville"}]')},
        "occupancy": {"SEM:0001": (200, '{"timeSlots":["06:00","06:30"],'
                                         '"occupancy":{"routeDirection":{"SEM:A:0":[0.5]}}}')},
    }


def _sheet(name: str, *rows: str) -> dict:
    """A made-up sheet: header in row 4 (6 for MD), then data rows of blank-separated cells."""
    top = 6 if name.startswith("MD") else 4
    return {name: {(top + i, j): v for i, row in enumerate(rows) for j, v in enumerate(row.split())}}


def _workbook(folder: str, line: str, *sheets: dict) -> None:
    os.makedirs(folder, exist_ok=True)
    held = {k: v for s in sheets for k, v in s.items()}
    index = {(i, c): v for i, name in enumerate(held) for c, v in enumerate((name, "made up"))}
    write_xlsx(f"{folder}/{line}.xlsx", {"SOMMAIRE": index, **held})


def test_survey_ingest_from_workbooks(spark, scratch_dir):
    """Two lines; a rerun of one, which has lost a kind, leaves the other as it was."""
    od, lines = _sheet("MD-S1", "x A B", "A 0 2", "B 3 0", "Total 3 2"), _sheet("MLIG-S1", "x L1", "A 4")
    out = f"{scratch_dir}/out"
    _workbook(f"{scratch_dir}/one", "012", od, lines)
    _workbook(f"{scratch_dir}/one", "B", od)
    summary = lambda df: {(r.line, r.kind): (r.rows, r.passengers) for r in df.collect()}
    first = summary(survey_ingest_workbooks(spark, f"{scratch_dir}/one", out, ["012", "B"]))
    assert first == {("012", "od"): (2, 5.0), ("012", "line_transfers"): (1, 4.0), ("B", "od"): (2, 5.0)}
    _workbook(f"{scratch_dir}/two", "012", _sheet("MD-S1", "x A B", "A 0 9"))
    again = summary(survey_ingest_workbooks(spark, f"{scratch_dir}/two", out))
    assert again == {("012", "od"): (1, 9.0), ("B", "od"): (2, 5.0)}
    with pytest.raises(FileNotFoundError, match="NOPE"):
        survey_ingest_workbooks(spark, f"{scratch_dir}/one", out, ["NOPE"])


def test_csv_keeps_texts_as_they_are(spark, scratch_dir):
    texts = ["  lead", "trail ", "   ", "", None, 'q"uo"te', "a,b", "line\nbreak", "cr\r\nlf", "\\", "null", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    csv_io.write_csv(df, f"{scratch_dir}/t")
    assert dict(csv_io.read_csv(spark, f"{scratch_dir}/t", df.schema).collect()) == dict(enumerate(texts))


def test_large_seed_files_are_read_in_pieces(spark, scratch_dir):
    times = Tables(spark, data_dir("sf0.01")).stop_times
    csv_io.write_csv(times.coalesce(1), f"{scratch_dir}/stop_times.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
        back = csv_io.read_csv(spark, f"{scratch_dir}/stop_times.csv", times.schema, multi_line=False)
        assert back.rdd.getNumPartitions() > 3 and back.count() == times.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_read_or_fetch_reuses_saved_table(spark, scratch_dir):
    from railyard.sources.tables import read_or_fetch
    calls = []

    def fetch():
        calls.append(1)
        return spark.createDataFrame([("SEM:A",)], "id string")

    path = f"{scratch_dir}/lines"
    assert read_or_fetch(spark, path, fetch).count() == 1
    assert read_or_fetch(spark, path, fetch).count() == 1
    assert len(calls) == 1


def test_materialize_and_union(spark, scratch_dir):
    from railyard.sources.tables import materialize, union_all_by_name
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("y",)], "k string")
    both = union_all_by_name([a, b, a])
    assert sorted((r.k, r.v) for r in both.collect()) == [("x", 1), ("x", 1), ("y", None)]
    view = materialize(both, "stacked_rows", kind="view")
    assert view.count() == 3
    table = materialize(both, "stacked_table", path=f"{scratch_dir}/stacked")
    assert table.count() == 3
    assert materialize(a, "stacked_table", path=f"{scratch_dir}/stacked").count() == 1
