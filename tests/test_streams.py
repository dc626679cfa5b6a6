import datetime as dt

from demandlab.operators.clicks import click_features
from demandlab.operators.competitors import daily_quote_stats
from demandlab.operators.sales import daily_item_sales
from demandlab.sources import schemas
from demandlab.streaming import facts
from helpers import money, ts

SALE = 52000000011


def _write(spark, rows, table, folder):
    spark.createDataFrame(rows, schemas.TABLES[table]).coalesce(1).write.mode("append").parquet(folder)


def _sorted(frame, cols):
    return sorted(tuple(r[c] for c in cols) for r in frame.select(*cols).collect())


def test_sales_stream_counts_late_rows_and_restarts_without_double_counting(spark, scratch):
    source, result, checkpoint = scratch + "/src", scratch + "/out", scratch + "/cp"
    first = [(1, 10, ts("2024-03-01 10:00:00"), SALE, 2, ts("2024-03-01 10:00:00")),
             (2, 10, ts("2024-03-01 11:00:00"), SALE, None, ts("2024-03-01 11:00:00")),
             (3, 11, ts("2024-03-02 00:00:00"), SALE, 1, ts("2024-03-02 00:10:00")),
             (4, 11, ts("2024-03-02 09:00:00"), 52000000012, 7, ts("2024-03-02 09:00:00"))]
    later = [(1, 10, ts("2024-03-01 10:00:00"), SALE, 2, ts("2024-03-01 10:00:00")),
             (5, 10, ts("2024-03-01 23:00:00"), SALE, 4, ts("2024-03-09 08:00:00")),
             (6, 12, ts("2024-02-20 08:00:00"), SALE, None, ts("2024-03-09 08:00:00"))]
    _write(spark, first, "order_events", source)
    facts.run_to_end(facts.sales_label_stream(spark, source, result, checkpoint, SALE))
    facts.run_to_end(facts.sales_label_stream(spark, source, result, checkpoint, SALE))
    _write(spark, later, "order_events", source)
    facts.run_to_end(facts.sales_label_stream(spark, source, result, checkpoint, SALE))
    batch = daily_item_sales(spark.createDataFrame(first + later, schemas.ORDER_EVENTS), SALE)
    cols = ["item_id", "event_date", "units", "events"]
    got = _sorted(spark.read.parquet(result), cols)
    assert got == _sorted(batch, cols)
    assert (10, dt.date(2024, 3, 1), 6, 3) in got and (12, dt.date(2024, 2, 20), None, 1) in got


def test_click_stream_equals_batch_features(spark, scratch):
    source, result, checkpoint = scratch + "/src", scratch + "/out", scratch + "/cp"
    day = dt.date(2024, 3, 1)
    rows = [(1, ts("2024-03-01 10:00:00"), day, 50, "view", "100"),
            (2, ts("2024-03-01 10:01:00"), day, 50, "to_cart", "0100"),
            (3, ts("2024-03-01 10:02:00"), day, None, "error", " 100 "),
            (4, ts("2024-03-01 10:03:00"), day, 51, "view", "1e3")]
    late = [(2, ts("2024-03-01 10:01:00"), day, 50, "to_cart", "0100"),
            (5, ts("2024-02-28 10:01:00"), dt.date(2024, 2, 28), 52, "increment", "100")]
    _write(spark, rows, "site_events", source)
    facts.run_to_end(facts.click_features_stream(spark, source, result, checkpoint))
    _write(spark, late, "site_events", source)
    facts.run_to_end(facts.click_features_stream(spark, source, result, checkpoint))
    cols = ["event_date", "sku", "views_qty", "cart_qty"]
    batch = click_features(spark.createDataFrame(rows + late, schemas.SITE_EVENTS))
    assert _sorted(spark.read.parquet(result), cols) == _sorted(batch, cols)


def test_price_stream_keeps_the_newest_row_whatever_the_arrival(spark, scratch):
    source, result, checkpoint = scratch + "/src", scratch + "/out", scratch + "/cp"

    def row(item, moment, price):
        return (item, ts(moment), money(price), money(1), None, None, None, None)

    _write(spark, [row(1, "2024-02-01 00:00:00", 20), row(2, "2024-01-01 00:00:00", 5)], "price_changes", source)
    as_of = dt.datetime(2024, 3, 1)
    facts.run_to_end(facts.price_log_stream_latest(spark, source, result, checkpoint, as_of))
    _write(spark, [row(1, "2024-01-15 00:00:00", 10), row(1, "2024-03-05 00:00:00", 99),
                   row(2, "2024-02-10 00:00:00", 6)], "price_changes", source)
    facts.run_to_end(facts.price_log_stream_latest(spark, source, result, checkpoint, as_of))
    got = {r.item_id: r.start_price for r in spark.read.parquet(result).collect()}
    assert got == {1: 20.0, 2: 6.0}


def test_quote_stream_equals_batch_daily_stats(spark, scratch):
    source, result, checkpoint = scratch + "/src", scratch + "/out", scratch + "/cp"
    first = [(1, 7, ts("2024-03-01 10:00:00"), money(10)), (1, 8, ts("2024-03-01 00:00:00"), None)]
    second = [(1, 7, ts("2024-03-01 10:00:00"), money(10)), (1, 9, ts("2024-03-01 23:00:00"), money(40)),
              (2, 7, ts("2024-02-01 10:00:00"), None)]
    _write(spark, first, "competitor_quotes", source)
    facts.run_to_end(facts.competitor_quotes_stream_daily(spark, source, result, checkpoint))
    _write(spark, second, "competitor_quotes", source)
    facts.run_to_end(facts.competitor_quotes_stream_daily(spark, source, result, checkpoint))
    cols = ["item_id", "quote_date", "competitor_qty", "min_price", "avg_price", "max_price"]
    batch = daily_quote_stats(spark.createDataFrame(first + second, schemas.COMPETITOR_QUOTES))
    got = _sorted(spark.read.parquet(result), cols)
    assert got == _sorted(batch, cols)
    assert (1, dt.date(2024, 3, 1), 3, 10.0, 20.0, 40.0) in got
