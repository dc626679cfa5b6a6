import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from demandlab.config import RunConfig
from demandlab.operators import ingest, refresh
from demandlab.operators.assembly import feature_table
from demandlab.operators.universe import training_items
from demandlab.sources.schemas import FEATURE_SCHEMA
from demandlab.sources.sinks import ResultSink, export_csv, read_csv
from helpers import frames, money, product, ts

SALE = 52000000011


def test_result_sink_replaces_and_rejects_unknown_modes(spark, scratch):
    sink = ResultSink(scratch)
    first = spark.createDataFrame([(k, 1) for k in range(5)], "sku bigint, n bigint")
    sink.save(first, "error")
    sink.save(first.where("sku < 3"), "error")
    assert sorted(r.sku for r in sink.load(spark, "error").collect()) == [0, 1, 2]
    with pytest.raises(ValueError):
        sink.save(first, "forecast")
    assert not os.path.exists(os.path.join(scratch, "forecast"))
    sink.save(first, "forecast", table="forecast_table")
    assert sink.load(spark, "forecast", table="forecast_table").count() == 5


def test_csv_export_keeps_nulls_and_replaces_same_date(spark, scratch):
    rows = [tuple([dt.date(2024, 3, 1), 1] + [None] * (len(FEATURE_SCHEMA.fields) - 2)),
            tuple([dt.date(2024, 3, 1), 2, 5] + [1] * 4 + [1.5] * 8 + [3] + [2] + [1.0] * 3 + [4, 5, 6])]
    frame = spark.createDataFrame(rows, FEATURE_SCHEMA)
    export_csv(frame, scratch, dt.date(2027, 1, 1), "test.csv")
    path = export_csv(frame, scratch, dt.date(2027, 1, 1), "test.csv")
    assert os.path.basename(path) == "2027-01-01test.csv"
    back = read_csv(spark, path, FEATURE_SCHEMA)
    assert sorted(back.collect()) == sorted(frame.collect())


def _order_rows():
    return [(1, 10, ts("2024-03-01 10:00:00"), SALE, 2, ts("2024-03-01 10:05:00")),
            (1, 10, ts("2024-03-01 10:00:00"), SALE, 2, ts("2024-03-01 10:05:00")),
            (2, 11, ts("2024-03-02 10:00:00"), SALE, None, ts("2024-03-02 10:05:00")),
            (3, 99, ts("2024-03-02 11:00:00"), SALE, 1, ts("2024-03-05 11:00:00"))]


def test_ingest_merges_by_event_id(spark, scratch):
    clean, quarantine = scratch + "/clean", scratch + "/rejected"
    t = frames(spark, order_events=_order_rows())
    ingest.ingest_order_events(spark, t.order_events(), clean, quarantine)
    ingest.ingest_order_events(spark, t.order_events(), clean, quarantine)
    more = frames(spark, order_events=_order_rows() + [(4, 10, ts("2024-03-03 09:00:00"), SALE, 1,
                                                         ts("2024-03-03 09:00:00"))])
    ingest.ingest_order_events(spark, more.order_events(), clean, quarantine)
    stored = spark.read.parquet(clean)
    assert sorted(r.event_id for r in stored.collect()) == [1, 3, 4]
    assert [(r.event_id, r.reason) for r in spark.read.parquet(quarantine).collect()] == [(2, "null_qty")]


def test_late_days_use_recorded_build_times(spark):
    t = frames(spark, order_events=_order_rows())
    late = ingest.late_sale_days(t.order_events(), SALE, 1, dt.date(2024, 2, 25), dt.date(2024, 3, 10))
    got = {r.snapshot_date: r.late_events for r in late.collect()}
    # Event 3 (2024-03-02 11:00, loaded 03-05 11:00) is late for its label day and for
    # the trailing windows of 03-04 .. 03-07 that were built before it arrived.
    assert got == {dt.date(2024, 3, 2): 1, dt.date(2024, 3, 4): 1}
    builds = spark.createDataFrame([(dt.date(2024, 3, 4), dt.datetime(2024, 3, 6))],
                                   "snapshot_date date, built_at timestamp_ntz")
    later = ingest.late_sale_days(t.order_events(), SALE, 1, dt.date(2024, 2, 25), dt.date(2024, 3, 10), builds)
    assert {r.snapshot_date for r in later.collect()} == {dt.date(2024, 3, 2)}


def test_refresh_replaces_only_the_given_days_and_is_repeatable(spark, scratch):
    prices = [(10, ts("2024-01-01 00:00:00"), money(100), money(60), None, None, None, None)]
    t = frames(spark, products=[product(10, 500), product(11, 501)], order_events=_order_rows(),
               price_changes=prices)
    items = training_items(t.products(), t.brands(), t.product_types())
    cfg = RunConfig(run_date=dt.date(2024, 3, 4), sale_code=SALE)
    history, log = scratch + "/history", scratch + "/builds"
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)]
    refresh.refresh(spark, t, items, cfg, history, log, days)
    before = {r.snapshot_date: r for r in spark.read.parquet(history).where("sku = 500").collect()}
    once = sorted(refresh.refresh(spark, t, items, cfg, history, log, [dt.date(2024, 3, 3)]).collect())
    twice = sorted(refresh.refresh(spark, t, items, cfg, history, log, [dt.date(2024, 3, 3)]).collect())
    assert once == twice and len(once) == 6
    after = {r.snapshot_date: r for r in spark.read.parquet(history).where("sku = 500").collect()}
    assert after[dt.date(2024, 3, 1)] == before[dt.date(2024, 3, 1)]
    expected = sorted(feature_table(t, items, days, cfg).collect())
    assert sorted(spark.read.schema(FEATURE_SCHEMA).parquet(history)
                  .select(*[f.name for f in FEATURE_SCHEMA.fields]).collect()) == expected
    assert spark.read.parquet(log).where(F.col("snapshot_date") == dt.date(2024, 3, 3)).count() == 3
