"""Reports: filter fails open, extra and computed columns, Python hooks, export round trip."""

import csv
import glob
import os
from datetime import date

from pyspark.sql import functions as F

from sightline.operators import reports as R
from sightline.operators.report_files import check_files

LIFE = "dataset STRING, entity_id STRING, json_data STRING, dt_inclusion DATE, dt_exclusion DATE"
SPECS = ("report_id BIGINT, dataset STRING, title STRING, extract_keys ARRAY<STRING>, drop_key STRING, drop_value STRING, "
         "lookup_key STRING, lookup_map STRING, lookup_column STRING")
MAPS = "entry_id BIGINT, map_name STRING, from_value STRING, to_value STRING"

R1 = '{"foo":"bar","genre":"jazz","record":"record 1"}'
R2 = '{"foo":"baz","genre":"blues","record":"record 2"}'
R3 = '{"foo":"bal","genre":"disco","record":"record 3"}'


def lifecycle(spark):
    rows = [("reg", "e1", R1, date(2026, 2, 1), date(2026, 3, 1)), ("reg", "e2", R2, date(2026, 4, 1), None),
            ("reg", "e3", R3, date(2026, 2, 1), None), ("reg", "e4", "[1]", date(2026, 2, 1), None),
            ("reg", "e5", "null", date(2026, 2, 1), None), ("reg", "e6", None, date(2026, 2, 1), None)]
    return spark.createDataFrame(rows, LIFE)


def maps(spark):
    return spark.createDataFrame([(1, "tracks", "jazz", "Miles Davis - So What"), (2, "tracks", "blues", "Robert Johnson - Cross Road Blues"),
                                  (3, "tracks", "disco", "Donna Summer - I Feel Love")], MAPS)


def specs(spark):
    return spark.createDataFrame([
        (1, "reg", "plain", ["foo", "genre"], None, None, None, None, None),
        (2, "reg", "lookup", ["foo", "genre", "ideal_track"], None, None, "genre", "tracks", "ideal_track"),
        (3, "reg", "filter", ["foo", "genre", "ideal_track"], "genre", "disco", None, None, None),
        (4, "other", "empty", ["foo", "foo"], None, None, None, None, None),
    ], SPECS)


def test_filter_fails_open(spark):
    kept = R.filtered(R.report_rows(lifecycle(spark), specs(spark)))
    by = {}
    for r in kept.collect():
        by.setdefault(r.report_id, set()).add(r.entity_id)
    assert by[1] == {"e1", "e2", "e3", "e4", "e5", "e6"}
    assert by[3] == {"e1", "e2", "e4", "e5", "e6"}


def test_computed_and_extracted(spark):
    kept = R.filtered(R.report_rows(lifecycle(spark), specs(spark)))
    comp = {(r.report_id, r.entity_id): r.value for r in R.computed(kept, maps(spark)).collect()}
    assert comp[(2, "e1")] == "Miles Davis - So What" and comp[(2, "e3")] == "Donna Summer - I Feel Love"
    assert comp[(2, "e5")] == "" and comp[(2, "e4")] is None and comp[(2, "e6")] is None
    ex = {(r.report_id, r.entity_id, r.key): r.value for r in R.extracted(kept).collect()}
    assert ex[(3, "e1", "ideal_track")] is None and ex[(1, "e2", "genre")] == "blues" and ex[(1, "e4", "foo")] is None


def test_python_hooks_match_columns(spark):
    rows = R.report_rows(lifecycle(spark), specs(spark)).filter("report_id = 3")
    by_udf = R.filter_with(rows, lambda p: p.get("genre") != "disco")
    assert sorted(r.entity_id for r in by_udf.collect()) == sorted(r.entity_id for r in R.filtered(rows).collect())
    table = {"jazz": "Miles Davis - So What", "blues": "Robert Johnson - Cross Road Blues", "disco": "Donna Summer - I Feel Love"}
    applied = R.apply_with(rows, "ideal_track", lambda p: table.get(p.get("genre"), "") if isinstance(p.get("genre"), str) else "")
    got = {r.entity_id: r.ideal_track for r in applied.collect()}
    assert got["e1"] == "Miles Davis - So What" and got["e5"] == "" and got["e4"] is None and got["e6"] is None


def test_layout_and_export_round_trip(spark, scratch):
    lay = {(r.report_id, r.position): r.column_name for r in R.layout(specs(spark)).collect()}
    assert lay[(2, 1)] == "JSON" and lay[(2, 6)] == "ideal_track" and lay[(4, 5)] == "foo"
    kept = R.filtered(R.report_rows(lifecycle(spark), specs(spark)))
    rows = R.wide_rows(kept, maps(spark))
    for rid in (2, 4):
        header = [lay[(rid, p)] for p in sorted(p for (r, p) in lay if r == rid)]
        out = os.path.join(scratch, "reports", f"report_{rid}")
        own = rows.filter(F.col("report_id") == rid)
        R.write_sheets(own, header, own.count(), out)
        parts = sorted(glob.glob(f"{out}/part-*.csv"))
        assert parts, "a report folder always has a part file"
        with open(parts[0], newline="", encoding="utf-8") as fh:
            lines = list(csv.reader(fh))
        assert lines[0] == header
        if rid == 2:
            body = {row[0]: row for row in lines[1:]}
            assert body[R1][1:] == ["2026-02-01", "2026-03-01", "bar", "jazz", "Miles Davis - So What"]
        else:
            assert lines[1:] == []


def _read_folder(path):
    rows = []
    header = None
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            lines = list(csv.reader(fh))
        if lines:
            assert header is None or lines[0] == header
            header = lines[0]
            rows.extend(lines[1:])
    return header, rows


def test_export_reports_writes_one_folder_per_report(spark, scratch):
    lay = R.layout(specs(spark))
    kept = R.filtered(R.report_rows(lifecycle(spark), specs(spark)))
    rows = R.wide_rows(kept, maps(spark))
    cells = R.long_cells(rows)
    out = os.path.join(scratch, "nested", "reports")
    listing = {r.report_id: (r.path, r.rows) for r in R.export_reports(rows, lay, out).collect()}
    headers = {}
    for r in lay.orderBy("report_id", "position").collect():
        headers.setdefault(r.report_id, []).append(r.column_name)
    assert set(listing) == set(headers)
    for rid, (path, n) in listing.items():
        assert path == os.path.join(out, f"report_{rid}")
        header, lines = _read_folder(path)
        assert header == headers[rid]
        assert len(lines) == n == cells.filter(F.col("report_id") == rid).select("entity_id").distinct().count()
    _, rows2 = _read_folder(listing[2][0])
    by_payload = {r[0]: r for r in rows2}
    assert by_payload[R1][1:] == ["2026-02-01", "2026-03-01", "bar", "jazz", "Miles Davis - So What"]
    assert listing[4][1] == 0


def test_files_are_read_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(R, "SHEET_ROWS", 2)
    odd = [("reg", f"x{i}", text, date(2026, 2, 1), None) for i, text in enumerate(['{"foo":"a,\\"b"}', '{"foo":\r\n " c "}', '{"foo":""}', '{"foo":"#\\n"}', '{"foo":""}'])]
    life = lifecycle(spark).unionByName(spark.createDataFrame(odd, LIFE))
    rows, lay = R.wide_rows(R.filtered(R.report_rows(life, specs(spark))), maps(spark)).checkpoint(), R.layout(specs(spark))
    exported = R.export_reports(rows, lay, os.path.join(scratch, "out"))
    check = lambda: {r.report_id: r for r in check_files(exported, rows, lay).collect()}
    found = check()
    assert {k: r.rows for k, r in found.items()} == {1: 11, 2: 11, 3: 10, 4: 0}
    assert all(r.headers_ok and r.changed_rows == 0 and sum(r.rows_per_file) == r.rows and max(r.rows_per_file) <= 2 for r in found.values())
    assert found[4].rows_per_file == [0]

    parts = {rid: sorted(glob.glob(f"{scratch}/out/report_{rid}/part-*.csv")) for rid in (1, 2, 3, 4)}
    for path in (parts[1][0], parts[4][0]):  # lost files
        os.remove(path)
    for rid, old, new in ((2, "genre", "Genre"), (3, "2026-02-01", "2026-02-02")):
        for path in parts[rid]:  # a wrong header, and changed cells
            os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
            text = open(path, newline="", encoding="utf-8").read()
            head, body = text.split("\n", 1)
            with open(path, "w", newline="", encoding="utf-8") as fh:
                fh.write(head.replace(old, new) + "\n" + body.replace(old, new) if rid == 3 else head.replace(old, new) + "\n" + body)
    found = check()
    assert found[1].headers_ok and 0 < found[1].changed_rows == 11 - found[1].rows
    assert not found[2].headers_ok and found[2].changed_rows == 0
    assert found[3].headers_ok and found[3].rows == 10 and found[3].changed_rows == 9
    assert (found[4].rows, found[4].rows_per_file, found[4].headers_ok) == (0, [], False)


def test_row_counts(spark):
    counts = {r.report_id: (r.rows, r.dropped, r.undecodable, r.departed) for r in R.row_counts(R.report_rows(lifecycle(spark), specs(spark)), specs(spark)).collect()}
    assert counts[3] == (5, 1, 2, 1) and counts[4] == (0, 0, 0, 0)
