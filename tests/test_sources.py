"""Dump files round trip, log segments and JDBC tables."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from sightline.sources.json_lines import read_dump_files, write_dump_files
from tests.builders import Log
from tests.conftest import ts


def test_dump_files_round_trip(spark, scratch):
    log = Log("reg_a")
    # Made-up items: spaces kept, line breaks, escapes, NFD letters, an invalid text and a SQL NULL.
    log.batch(['  {"a":1} ', '{\n"b":\r\n2}\n', "\n", "", '{"x":"\\u00e9"}', '{"n":"é"}', "{broken", None], ts("2026-02-01 10:00"), page=3)
    log.batch(['[1]', '"s"'], None, page=1, received_at=ts("2026-02-02 11:00"))
    rows = list(log.rows)
    log.rows += [r for r in rows if r[1] == 2]  # a batch delivered twice
    items = log.df(spark)
    write_dump_files(items, f"{scratch}/dumps")
    back = read_dump_files(spark, f"{scratch}/dumps")
    want = Counter(tuple(r) for r in items.filter(F.col("json_data").isNotNull()).collect())
    got = Counter(tuple(r) for r in back.select(*items.columns).collect())
    assert got == want


def test_pages_share_one_folder(spark, scratch):
    log = Log("reg_a")
    for page in range(1, 4):
        log.batch(['{"a":1}', '{"a":2}'], ts("2026-02-01 10:00"), page=page)  # equal texts on every page
    write_dump_files(log.df(spark), f"{scratch}/pages-dumps")
    files = list(Path(f"{scratch}/pages-dumps/lines").iterdir())
    assert len(files) == 3
    assert {f.read_text() for f in files} == {'{"a":1}\n{"a":2}\n'}


def test_dump_files_in_other_stores(spark, scratch, monkeypatch):
    monkeypatch.setattr("sightline.sources.fs.disk_path", lambda spark, path: None)
    test_dump_files_round_trip(spark, f"{scratch}/store")
