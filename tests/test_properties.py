"""Properties checked on generated inputs against brute-force Python, and on the small tables."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import data_dir
from demandlab.operators import dataset, sales
from demandlab.operators.universe import training_items
from demandlab.plans import features
from helpers import frames, product

SALE = 1
OTHER = 2
START = dt.datetime(2024, 1, 1)
DAYS = [dt.date(2024, 1, 6) + dt.timedelta(days=k) for k in range(4)]
ITEM_SKU = {10: 500, 11: 501}
WINDOW_NAMES = ["sales", "sales_n", "sales_2n", "sales_3n", "sales_4n"]

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Events on whole hours between Jan 1 and Jan 11, so midnights (window edges) come up often.
event = st.tuples(st.sampled_from(sorted(ITEM_SKU)), st.integers(0, 10 * 24 // 6).map(lambda h: h * 6),
                  st.sampled_from([SALE, SALE, SALE, OTHER]), st.one_of(st.none(), st.integers(-3, 20)),
                  st.booleans())


def _midnight(day: dt.date, shift: int = 0) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=shift), dt.time())


def _brute_windows(events, n):
    """Closed windows: label [D, D+1], trailing k [D-kN-1, D-1], each event id once."""
    unique = {}
    for event_id, item, at, action, qty in events:
        unique.setdefault(event_id, (item, at, action, qty))
    expected = {}
    for day in DAYS:
        bounds = [(_midnight(day), _midnight(day, 1))]
        bounds += [(_midnight(day, -k * n - 1), _midnight(day, -1)) for k in range(1, 5)]
        for item, sku in ITEM_SKU.items():
            sums = []
            for lo, hi in bounds:
                qtys = [q for it, at, action, q in unique.values()
                        if it == item and action == SALE and lo <= at <= hi and q is not None]
                sums.append(sum(qtys) if qtys else None)
            if any(v is not None for v in sums):
                expected[(day, sku)] = tuple(sums)
    return expected


@SLOW
@given(st.lists(event, max_size=25), st.sampled_from([1, 2]))
def test_sales_windows_match_brute_force(spark, drawn, n):
    events = []
    for event_id, (item, hour, action, qty, repeat) in enumerate(drawn):
        at = START + dt.timedelta(hours=hour)
        events.append((event_id, item, at, action, qty))
        if repeat:
            events.append((event_id, item, at, action, qty))  # a repeated delivery of the same event
    t = frames(spark, products=[product(item, sku) for item, sku in ITEM_SKU.items()],
               order_events=[(e, i, at, a, q, at) for e, i, at, a, q in events])
    items = training_items(t.products(), t.brands(), t.product_types())
    got = {}
    for r in sales.sales_windows(t.order_events(), items, DAYS, n, SALE).collect():
        values = tuple(r[c] for c in WINDOW_NAMES)
        if any(v is not None for v in values):
            got[(r.snapshot_date, r.sku)] = values
    assert got == _brute_windows(events, n)


label = st.one_of(st.none(), st.integers(-2, 5))


@SLOW
@given(st.lists(st.tuples(st.sampled_from(DAYS), label), max_size=60), st.integers(0, 1000))
def test_balancing_is_exact_on_any_label_mix(spark, drawn, seed):
    rows = [Row(snapshot_date=day, sku=sku, sales=value) for sku, (day, value) in enumerate(drawn)]
    frame = spark.createDataFrame(rows, "snapshot_date date, sku bigint, sales bigint")
    kept = dataset.balanced_sample(frame, seed).collect()
    by_key = {(r.snapshot_date, r.sku): r.sales for r in rows}
    assert all(by_key[(r.snapshot_date, r.sku)] == r.sales for r in kept)
    assert len({(r.snapshot_date, r.sku) for r in kept}) == len(kept)
    for day in DAYS:
        labels = [v for d, v in drawn if d == day]
        positives = sum(1 for v in labels if v is not None and v > 0)
        missing = sum(1 for v in labels if v is None)
        kept_day = [r.sales for r in kept if r.snapshot_date == day]
        assert sum(1 for v in kept_day if v is not None and v > 0) == positives
        assert sum(1 for v in kept_day if v is None) == min(positives, missing)
        assert all(v is None or v > 0 for v in kept_day)


def _rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_feature_rows_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(features.build_training_features(spark, folder, range(1, 4)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(features.build_training_features(spark, folder, range(1, 4)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and len(one) > 0


def test_feature_history_has_one_row_per_day_and_sku(spark):
    history = features.build_training_features(spark, data_dir("odd"), range(1, 9))
    counts = history.agg(F.count(F.lit(1)).alias("rows"),
                         F.count_distinct("snapshot_date", "sku").alias("keys")).first()
    assert counts.rows == counts.keys > 0
