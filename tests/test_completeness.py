"""Loaded and missing pages of announced dumps, on hand-worked rows."""

from datetime import date, datetime

from sightline.operators.completeness import pages_to_refetch, snapshot_completeness
from sightline.plans.tracker import Tracker
from tests.builders import Log, datasets


def test_missing_pages_and_shares(spark):
    evening, night = datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 0, 10)
    log = Log()
    log.batch(["1", "2"], evening, page=1)
    log.batch(["3"], night, page=2)
    log.batch(["{broken"], night, page=3)
    log.batch(["{broken"], night, page=4)
    log.batch(["4"], night, page=4)
    log.batch(["5"], night, page=9)
    dumps = spark.createDataFrame(
        [(1, "reg", evening, 5), (2, "reg", datetime(2024, 1, 5), 1), (3, "reg", datetime(2024, 1, 6), 0)],
        "dump_id BIGINT, dataset STRING, started_at TIMESTAMP, total_pages INT",
    )
    batches = spark.createDataFrame([(b, 1) for b in range(1, 7)], "batch_id BIGINT, dump_id BIGINT")
    tracker = Tracker.from_items(log.df(spark), datasets(spark))

    pages = pages_to_refetch(tracker.items, tracker.quarantine, dumps, batches).collect()
    assert sorted((r.dump_id, r.page_number, r.reason) for r in pages) == [(1, 3, "rejected"), (1, 5, "missing"), (2, 1, "missing")]

    shares = snapshot_completeness(tracker.dated, tracker.datasets, dumps, batches).collect()
    assert sorted(map(tuple, shares)) == [
        ("reg", date(2024, 1, 1), 5, 1, 0.2),
        ("reg", date(2024, 1, 2), 5, 2, 0.4),
        ("reg", date(2024, 1, 5), 1, 0, 0.0),
        ("reg", date(2024, 1, 6), 0, 0, None),
    ]
