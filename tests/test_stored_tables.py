"""Stored price periods and sales sums: equal to what the whole logs give, and cheap to keep current."""

import datetime as dt
import random

from pyspark.sql import functions as F

from conftest import data_dir
from demandlab.config import SALE_CODE, RunConfig
from demandlab.operators.price_periods import merge_price_rows, prices_at, read_periods
from demandlab.operators.prices import price_rows, prices_in_effect
from demandlab.operators.sale_sums import read_sale_sums, update_sale_sums
from demandlab.operators.sales import sales_windows
from demandlab.plans.features import build_training_features
from demandlab.plans.incremental import daily_feature_refresh
from demandlab.sources import schemas
from helpers import money, ts


def files(spark, path, column):
    """The files of each partition of a stored table."""
    found = spark.read.parquet(path).select(F.col(column).cast("string"), F.input_file_name()).distinct().collect()
    return {key: {f for k, f in found if k == key} for key, _ in found}


def _price(item, moment, price):
    return (item, moment, money(price), money(60), None, None, None, None)


def test_price_periods_do_not_depend_on_how_the_log_arrives(spark, scratch):
    rnd = random.Random(1)
    start = dt.datetime(2024, 1, 1)
    log = [_price(rnd.randint(1, 6), start + dt.timedelta(hours=12 * rnd.randint(0, 300)), rnd.randint(1, 9)) for _ in range(200)]
    frame = lambda rows: price_rows(spark.createDataFrame(rows, schemas.PRICE_CHANGES))
    merge_price_rows(frame(log), 0, scratch + "/whole")
    late_first = sorted(log, key=lambda x: x[1], reverse=True)
    for k, part in enumerate((late_first[:70], late_first[50:150], late_first[150:], log[:20], [])):
        merge_price_rows(frame(part), k, scratch + "/parts")
    periods = read_periods(spark, scratch + "/parts")
    assert sorted(map(str, periods.collect())) == sorted(map(str, read_periods(spark, scratch + "/whole").collect()))
    assert periods.count() == len({x[:2] for x in log})
    days = [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 10), dt.date(2024, 9, 1)]
    want = prices_in_effect(spark.createDataFrame(log, schemas.PRICE_CHANGES), days)
    assert sorted(prices_at(periods, days).collect()) == sorted(want.select(*prices_at(periods, days).columns).collect())


def test_a_new_price_leaves_closed_months_alone(spark, scratch):
    log = [_price(item, ts(f"2024-{month:02}-05 10:00:00"), month) for item in (1, 2) for month in range(1, 7)]
    merge_price_rows(price_rows(spark.createDataFrame(log, schemas.PRICE_CHANGES)), 0, scratch + "/periods")
    before = files(spark, scratch + "/periods", "ends")
    merge_price_rows(price_rows(spark.createDataFrame([_price(1, ts("2024-05-20 00:00:00"), 50)], schemas.PRICE_CHANGES)), 1, scratch + "/periods")
    after = files(spark, scratch + "/periods", "ends")
    assert {k for k in after if after[k] != before.get(k)} == {"2024-05", "2024-06", "open"}
    got = [(str(r.valid_from), str(r.valid_to)) for r in read_periods(spark, scratch + "/periods").where("item_id = 1 and valid_from >= '2024-05-01'")
           .orderBy("valid_from").collect()]
    assert got == [("2024-05-05 10:00:00", "2024-05-20 00:00:00"), ("2024-05-20 00:00:00", "2024-06-05 10:00:00"), ("2024-06-05 10:00:00", "None")]


def test_a_late_event_costs_one_date(spark, scratch):
    events = [(k, k % 5, ts(f"2024-03-{1 + k % 20:02} {'00' if k % 3 == 0 else '11'}:00:00"), SALE_CODE, k % 4 or None, ts(f"2024-03-{2 + k % 20:02} 12:00:00"))
              for k in range(100)]
    log = lambda rows: spark.createDataFrame(rows, schemas.ORDER_EVENTS)
    first = update_sale_sums(spark, log(events), SALE_CODE, scratch + "/s")
    assert len(first.days) == 20 and first.span == (dt.date(2024, 3, 1), dt.date(2024, 3, 20))
    before = files(spark, scratch + "/s/sums", "event_date")
    events += [(200, 1, ts("2024-03-07 09:00:00"), SALE_CODE, 3, ts("2024-03-25 00:00:00"))] * 2
    again = update_sale_sums(spark, log(events), SALE_CODE, scratch + "/s")
    # The newest date is made again too, as more rows may have been loaded in the same moment.
    assert again.days == [dt.date(2024, 3, 7), dt.date(2024, 3, 20)] and again.loaded_through == dt.datetime(2024, 3, 25)
    after = files(spark, scratch + "/s/sums", "event_date")
    assert {k for k in after if after[k] != before[k]} == {"2024-03-07", "2024-03-20"}
    items = spark.createDataFrame([(k, 10 + k // 2) for k in range(5)], "item_id long, sku long")
    days = [dt.date(2024, 3, d) for d in (5, 7, 8, 12)]
    stored = sales_windows(log([]), items, days, 2, SALE_CODE, stored_sums=read_sale_sums(spark, scratch + "/s"))
    assert sorted(stored.collect()) == sorted(sales_windows(log(events), items, days, 2, SALE_CODE).collect())


def test_refreshed_days_equal_those_built_from_the_logs(spark):
    cfg = RunConfig(run_date=dt.date(2026, 11, 10), n=2)
    stored = daily_feature_refresh(spark, data_dir("sf0.001"), cfg=cfg)
    days = [r[0] for r in stored.select("snapshot_date").distinct().collect()]
    assert dt.date(2026, 11, 9) in days and len(days) > 1
    built = build_training_features(spark, data_dir("sf0.001"), [(cfg.run_date - day).days for day in days], cfg=cfg)
    assert sorted(map(str, stored.collect())) == sorted(map(str, built.collect()))
