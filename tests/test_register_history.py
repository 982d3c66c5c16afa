"""Exact members, versions, field and key changes, against plain Python and hand-worked rows."""

import json
import random
import unicodedata
from datetime import date

from pyspark.sql import functions as F

from sightline import jobs
from sightline.functions import json as J
from sightline.functions import members as M
from sightline.operators import entities as E
from sightline.operators import reports as R
from sightline.operators import versions as V
from sightline.plans.tracker import Tracker
from tests.builders import Log, datasets
from tests.conftest import ts

LONG = "123456789012345678901234567890123456789012"


def test_one_value_agrees_with_the_json_module():
    rng = random.Random(1)

    def plain(text):
        try:
            json.loads(text, parse_constant=int)
            return True
        except ValueError:
            return False

    parts = ["{", "}", "[", "]", ",", ":", '"a"', "1", "-0", "01", "1.", "null", "tru", " ", '"\\x"', "1e5", '"']
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 7)))
        assert M.is_one_value(text) == plain(text), text
    assert M.is_one_value("[" * 5000 + "]" * 5000) and not M.is_one_value("[" * 5000 + "]" * 4999)


def test_report_cells_keep_numbers_as_written(spark):
    payload = f'{{"a":1.50,"b":1e2,"c":{LONG},"d":"x\\u0041","e":null,"f":true,"a.b":7, "f" : -0.0}}'
    rows = R._parsed(spark.createDataFrame([(payload,), ('{"a":12.5,"b":7}',), ("[1.50]",)], "json_data string"))
    cells = [R.member_cell(F.lit(k)) for k in ("a", "b", "c", "d", "e", "f", "a.b")]
    got = [tuple(r) for r in rows.select(*cells).collect()]
    assert got == [("1.50", "1e2", LONG, "xA", None, "-0.0", "7"), ("12.5", "7", *[None] * 5), (None,) * 7]


def test_deep_and_long_values_are_valid(spark):
    texts = ["[" * 1100 + "]" * 1100, '{"n":%s}' % ("7" * 1200), "[" * 1100 + "]" * 1099, "[1," * 400 + "1]"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(J.is_strict_json("t"), J.canonical("t")).collect()
    assert [r[0] for r in got] == [True, True, False, False]
    assert [r[1] for r in got[:2]] == texts[:2]


def rejected_page_log() -> Log:
    """Two keys of one uid, and a page that isn't JSON, made up for the test."""
    log = Log()
    log.batch(['{"k":"A","uid":7,"n":-0}', '{"k":"C","uid":8,"n":-0}'], ts("2026-02-01 10:00"))
    log.batch(["{'k':'A-0','uid':7}", '{12:-0}', '{"k":"A"x"-0","uid":7}'], ts("2026-02-02 10:00"))
    log.batch(['{"k":"B","uid":7,"n":-0}'], ts("2026-02-03 10:00"))
    return log


def test_texts_that_are_not_json_have_no_members():
    assert [M.raw_members(row[-1]) for row in rejected_page_log().rows if row[1] == 2] == [None] * 3


def test_key_closure_beside_a_rejected_page(spark):
    t = Tracker.from_items(rejected_page_log().df(spark), datasets(spark, [("reg", "R", "UTC", "k", True, 10)]))
    assert sorted(r["component_size"] for r in E.key_closure(t.records, t.keys).collect()) == [1, 2, 2]


def test_key_changes_beside_a_rejected_page(spark):
    t = Tracker.from_items(rejected_page_log().df(spark), datasets(spark, [("reg", "R", "UTC", "k", True, 10)]))
    changes = V.key_changes(t.sightings, E.uids(t.records), t.keys).select("uid", "old_key", "new_key").collect()
    assert [tuple(r) for r in changes] == [("7", "A", "B")]


def test_only_numbers_that_spark_respells_are_scanned(spark):
    texts = ['{"a":-0}', "-0.0", "[1,-0]", '{"a": -0}', '{"updated":"2026-03-05"}', '{"no":"RID-000-01"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(M.is_respelled(F.col("t"))).collect()] == [True] * 4 + [False] * 2


def test_uids_of_any_length(spark):
    texts = [f'{{"uid":{LONG}}}', '{"uid":5.0}', '{"uid":1e2}', '{"uid":-17}', '{"uid":"17"}', f'{{"uid":"{LONG}"}}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(J.integer_member("t", "uid")).collect()] == [LONG, None, None, "-17", None, None]


def test_field_changes_equal_plain_comparison(spark):
    rng = random.Random(7)
    values = ["1.50", "1.5", "1e1", "10", "null", '"a"', '"\\u0061"', '{"x":1,"y":2}', '{"y":2, "x":1}', "[1,2]", "[2,1]", '"A"', LONG]
    pick = lambda: "{" + ",".join(f'"{rng.choice("abcA")}":{rng.choice(values)}' for _ in range(rng.randint(0, 4))) + "}"
    texts = [pick() for _ in range(80)] + ["[1]", "null", '"s"']
    records = [("reg", str(i), t) for i, t in enumerate(texts)]
    pairs = [(i, rng.randrange(len(texts)), rng.randrange(len(texts))) for i in range(150)]
    changes = [("reg", f"e{i}", date(2026, 1, 1), str(a), str(b)) for i, a, b in pairs]
    got = V.field_changes(
        spark.createDataFrame(changes, "dataset string, entity_id string, dump_dt date, old_hash string, new_hash string"),
        spark.createDataFrame(records, "dataset string, hash string, json_data string"),
    ).collect()
    fields = lambda t: v if isinstance(v := json.loads(t), dict) else {}
    want = set()
    for i, a, b in pairs:
        old, new = fields(texts[a]), fields(texts[b])
        for k in old.keys() | new.keys():
            if k not in old or k not in new or old[k] != new[k]:
                want.add((f"e{i}", k, "added" if k not in old else "removed" if k not in new else "altered"))
    assert sorted((r.entity_id, r.field, r.change) for r in got) == sorted(want)
    for r in got:
        assert (r.old_value is None) == (r.change == "added") and (r.new_value is None) == (r.change == "removed")


def test_versions_show_the_register_of_every_date(spark, data_dir):
    t = jobs.tracker(spark, f"{data_dir}/sf0.001")
    days = {(r.dataset, r.entity_id, r.dump_dt): r.hash for r in t.daily_presence().collect()}
    dates = {(r.dataset, r.dump_dt) for r in t.calendar.collect()}
    found = jobs.register_versions(spark, f"{data_dir}/sf0.001").collect()
    shown = {}
    for r in found:
        for dataset, day in dates:
            if dataset == r.dataset and r.valid_from <= day and (r.valid_to is None or day < r.valid_to):
                assert (dataset, r.entity_id, day) not in shown
                shown[dataset, r.entity_id, day] = r.hash
    assert shown == days


def test_versions_split_at_absences_and_returns(spark):
    log = Log()
    for day, items in enumerate((["1", "2"], ["1", "3"], ["3"], ["1", "3"], ["1"]), 1):
        log.batch([f'{{"k":"e","v":{i}}}' if i != "1" else "1" for i in items], ts(f"2026-02-0{day} 10:00"))
    t = Tracker.from_items(log.df(spark), datasets(spark, [("reg", "Register", "UTC", "k", True, 100)]))
    got = V.register_versions(t.presence_days, t.records).filter("entity_id = 'e'").orderBy("valid_from").collect()
    d = lambda n: date(2026, 2, n)
    assert [(r.valid_from, r.valid_to, r.json_data) for r in got] == [(d(1), d(2), '{"k":"e","v":2}'), (d(2), d(5), '{"k":"e","v":3}')]
    got = V.register_versions(t.presence_days, t.records).filter("json_data = '1'").orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to) for r in got] == [(d(1), d(3)), (d(4), None)]


def test_key_changes_equal_a_walk_over_the_sightings(spark):
    rng = random.Random(3)
    keys = [None, "AB", "AB ", "ab", "Café", "Café", "x"]
    hashes = [(f"h{i}", str(i % 3) if i < 12 else None, rng.choice(keys)) for i in range(14)]
    sights = [(n, "reg", rng.choice(hashes)[0], n // 3, ts(f"2026-02-0{rng.randint(1, 3)} {rng.randint(10, 12)}:00")) for n in range(120)]
    got = V.key_changes(
        spark.createDataFrame(sights, "item_id bigint, dataset string, hash string, batch_id bigint, instant timestamp"),
        spark.createDataFrame([("reg", h, u) for h, u, _ in hashes], "dataset string, hash string, uid string"),
        spark.createDataFrame([("reg", h, k) for h, _, k in hashes if k], "dataset string, hash string, person_hash string"),
    ).collect()
    known, last, want = {h: (u, k) for h, u, k in hashes}, {}, {}
    for item, _, h, batch, instant in sorted(sights, key=lambda s: (s[4], s[3], s[0])):
        uid, key = known[h]
        if uid is not None:
            if uid in last and last[uid] != key:
                n, first = want.get((uid, last[uid], key), (0, instant))
                want[uid, last[uid], key] = (n + 1, first)
            last[uid] = key
    plain = lambda k: unicodedata.normalize("NFC", k.strip(" ")).lower()
    assert {(r.uid, r.old_key, r.new_key): r.changes for r in got} == {k: n for k, (n, _) in want.items()}
    for r in got:
        assert r.spelling_only == bool(r.old_key and r.new_key and plain(r.old_key) == plain(r.new_key))


def test_doubtful_exclusions(spark):
    d = lambda n: date(2026, 2, n)
    life = [("reg", "a", d(2)), ("reg", "b", d(3)), ("reg", "c", None), ("reg", "d", d(5)), ("other", "a", d(2))]
    got = V.doubtful_exclusions(
        spark.createDataFrame(life, "dataset string, entity_id string, dt_exclusion date"),
        spark.createDataFrame([("reg", d(n)) for n in range(1, 6)] + [("other", d(2))], "dataset string, dump_dt date"),
        spark.createDataFrame([("reg", d(2), 0.5), ("reg", d(3), 1.0), ("reg", d(4), 1.0)], "dataset string, dump_dt date, share double"),
    )
    want = [("other", "a", d(2), None, None), ("reg", "a", d(2), 0.5, d(3)), ("reg", "d", d(5), None, None)]
    assert sorted(map(tuple, got.collect())) == want
