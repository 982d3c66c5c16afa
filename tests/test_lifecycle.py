"""Golden lifecycle cases: the three-record example and edge cases of calendars and versions."""

import hashlib
from datetime import date

from pyspark.sql import functions as F

from sightline.operators.ingest import refused_hashes
from sightline.plans.tracker import Tracker
from tests.builders import Log, datasets
from tests.conftest import ts

R1 = '{"foo":"bar","genre":"jazz","record":"record 1"}'
R2 = '{"foo":"baz","genre":"blues","record":"record 2"}'
R3 = '{"foo":"bal","genre":"disco","record":"record 3"}'
D = {m: f"2026-{m:02d}-01 10:00" for m in (2, 3, 4)}


def golden_log() -> Log:
    log = Log()
    log.batch([R1, R2, R3], ts(D[2]))
    log.batch([R3], ts(D[3]))
    log.batch([R2, R3], ts(D[4]))
    return log


def lifecycle(spark, log, ds=None, **kw):
    t = Tracker.from_items(log.df(spark), ds or datasets(spark), **kw)
    return {(r.json_data, r.dt_inclusion, r.dt_exclusion) for r in t.lifecycle().collect()}


def d(s):
    return date.fromisoformat(s)


def test_golden(spark):
    got = lifecycle(spark, golden_log())
    assert got == {
        (R1, d("2026-02-01"), d("2026-03-01")),
        (R2, d("2026-04-01"), None),
        (R3, d("2026-02-01"), None),
    }


def test_repeated_sightings_change_nothing(spark):
    log = golden_log()
    log.rows += [(i + 1000, b, ds, p, dt, ra, j) for (i, b, ds, p, dt, ra, j) in log.rows]
    assert lifecycle(spark, log) == lifecycle(spark, golden_log())


def test_late_row_fills_gap(spark):
    log = golden_log()
    log.batch([R2], ts("2026-03-01 10:00"))
    assert (R2, d("2026-02-01"), None) in lifecycle(spark, log)


def test_late_row_adds_date_for_everyone(spark):
    log = golden_log()
    log.batch([R1], ts("2026-03-15 10:00"))
    assert lifecycle(spark, log) == {
        (R1, d("2026-03-15"), d("2026-04-01")),
        (R2, d("2026-04-01"), None),
        (R3, d("2026-04-01"), None),
    }


def test_versions_with_and_without_key(spark):
    a1, a2, b = '{"k":"A","v":1}', '{"k":"A","v":2}', '{"k":"B"}'
    log = Log()
    log.batch([a1, b], ts("2026-02-01 10:00"))
    log.batch([a2, b], ts("2026-03-01 10:00"))
    log.batch([b], ts("2026-04-01 10:00"))
    unkeyed = lifecycle(spark, log)
    assert unkeyed == {(a1, d("2026-02-01"), d("2026-03-01")), (a2, d("2026-03-01"), d("2026-04-01")), (b, d("2026-02-01"), None)}
    keyed_ds = datasets(spark, [("reg", "Register", "UTC", "k", True, 100)])
    assert lifecycle(spark, log, keyed_ds) == {(a2, d("2026-02-01"), d("2026-04-01")), (b, d("2026-02-01"), None)}


def test_tie_on_instant_goes_to_later_item(spark):
    a1, a2 = '{"k":"A","v":1}', '{"k":"A","v":2}'
    log = Log()
    log.batch([a1, a2], ts("2026-02-01 10:00"))
    ds = datasets(spark, [("reg", "Register", "UTC", "k", True, 100)])
    assert lifecycle(spark, log, ds) == {(a2, d("2026-02-01"), None)}


def test_revert_to_earlier_version(spark):
    a1, a2 = '{"k":"A","v":1}', '{"k":"A","v":2}'
    log = Log()
    log.batch([a1], ts("2026-02-01 10:00"))
    log.batch([a2], ts("2026-03-01 10:00"))
    log.batch([a1], ts("2026-04-01 10:00"))
    ds = datasets(spark, [("reg", "Register", "UTC", "k", True, 100)])
    assert lifecycle(spark, log, ds) == {(a1, d("2026-02-01"), None)}


def test_dump_across_midnight_depends_on_zone(spark):
    x, y = '{"x":1}', '{"y":1}'
    log = Log()
    log.batch([x], ts("2026-02-01 20:30"))
    log.batch([y], ts("2026-02-01 21:30"))
    assert lifecycle(spark, log) == {(x, d("2026-02-01"), None), (y, d("2026-02-01"), None)}
    moscow = datasets(spark, [("reg", "Register", "Europe/Moscow", None, True, 100)])
    assert lifecycle(spark, log, moscow) == {(x, d("2026-02-01"), d("2026-02-02")), (y, d("2026-02-02"), None)}
    assert lifecycle(spark, log, moscow, zone="UTC") == lifecycle(spark, log)


def test_consecutive_means_calendar_not_days(spark):
    # Monthly snapshots form one run although the dates are weeks apart.
    log = Log()
    for m in (1, 2, 3):
        log.batch([R1], ts(f"2026-{m:02d}-01 10:00"))
    assert lifecycle(spark, log) == {(R1, d("2026-01-01"), None)}


def test_islands_and_history(spark):
    t = Tracker.from_items(golden_log().df(spark), datasets(spark))
    isl = {(r.entity_id, r.island_start_dt, r.island_end_dt, r.n_snapshots, r.island_rank, r.dt_exclusion) for r in t.presence_islands().collect()}
    e2 = [r for r in isl if r[3] == 1 and r[4] == 2]
    assert len(e2) == 1 and e2[0][1] == d("2026-02-01") and e2[0][5] == d("2026-03-01")
    hist = t.entity_history().collect()
    assert len(hist) == 4
    latest = t.lifecycle().select("entity_id", "json_data").collect()
    hist_latest = {(r.entity_id, r.json_data) for r in hist if r.dt_exclusion is None or r.island_start_dt == d("2026-02-01") and r.json_data == R1}
    assert {(r.entity_id, r.json_data) for r in latest} <= hist_latest


def test_invalid_batch_contributes_nothing(spark):
    log = golden_log()
    log.batch(['{"c":3}', "{broken"], ts("2026-05-01 10:00"))
    assert lifecycle(spark, log) == lifecycle(spark, golden_log())
    t = Tracker.from_items(log.df(spark), datasets(spark))
    q = t.quarantine.collect()
    assert len(q) == 1 and q[0].n_items == 2 and q[0].bad_items == 1


def test_calendar_numbers_and_successors(spark):
    t = Tracker.from_items(golden_log().df(spark), datasets(spark))
    cal = sorted((r.dump_dt, r.dump_id, r.next_dump_dt, r.n_sightings) for r in t.calendar.collect())
    assert cal == [
        (d("2026-02-01"), 1, d("2026-03-01"), 3),
        (d("2026-03-01"), 2, d("2026-04-01"), 1),
        (d("2026-04-01"), 3, None, 2),
    ]
    assert t.calendar.filter(F.col("dump_id") > 3).count() == 0


def test_texts_are_parsed_after_equal_ones_are_grouped(spark):
    log = Log()
    for day in (1, 2, 3):
        log.batch(['{"k":"A"}', "{broken"], ts(f"2026-02-0{day} 10:00"))  # made-up invalid item for the test
    refused = refused_hashes(log.df(spark))
    plan = refused._jdf.queryExecution().optimizedPlan().toString().lower()
    above, below = plan.split("aggregate", 1)
    assert "parsejson" in above and "parsejson" not in below
    assert [r["hash"] for r in refused.collect()] == [hashlib.sha256(b"{broken").hexdigest()]
