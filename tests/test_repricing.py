"""Effects of price changes and undercut quotes on hand-made rows."""

import datetime as dt

from demandlab.operators.repricing import price_change_effect, undercut_quotes
from demandlab.operators.universe import training_items
from demandlab.sources import schemas
from demandlab.streaming import facts
from helpers import frames, money, product, ts

SALE = 52000000011


def _price(item_id, moment, price):
    return (item_id, ts(moment), money(price), money(50))


def _quote(item_id, competitor_id, moment, price):
    return (item_id, competitor_id, ts(moment), money(price))


PRICES = [_price(1, "2024-03-01 00:00:00", 100), _price(1, "2024-03-05 12:00:00", 80), _price(2, "2024-03-05 12:00:00", 80)]


def _price_log(spark, rows=PRICES):
    rows = spark.createDataFrame(rows, "item_id long, moment timestamp_ntz, price decimal(18,4), base_price decimal(18,4)")
    return spark.createDataFrame([], schemas.PRICE_CHANGES).unionByName(rows, allowMissingColumns=True)


def test_quotes_are_judged_by_the_price_of_their_moment(spark):
    quotes = [_quote(1, 7, "2024-03-05 11:59:59", 90), _quote(1, 7, "2024-03-05 12:00:00", 90), _quote(1, None, "2024-03-09 00:00:00", 60),
              _quote(1, None, "2024-03-09 00:00:00", 70), _quote(1, 7, "2024-02-01 00:00:00", 1), _quote(2, 7, "2024-03-05 11:00:00", 1),
              _quote(1, 8, "2024-03-09 00:00:00", None), _quote(3, 7, "2024-03-09 00:00:00", 1)]
    found = undercut_quotes(spark.createDataFrame(quotes, schemas.COMPETITOR_QUOTES), _price_log(spark))
    assert sorted((r.price_ts, r.competitor_id, r.rival_price, r.our_price, r.undercut_pct) for r in found.collect()) == [
        (ts("2024-03-05 11:59:59"), 7, 90.0, 100.0, 10.0), (ts("2024-03-09 00:00:00"), None, 60.0, 80.0, 25.0)]


def test_the_alert_stream_goes_on_without_losing_or_repeating_rows(spark, scratch):
    def run(*quotes):
        if quotes:
            spark.createDataFrame(quotes, schemas.COMPETITOR_QUOTES).coalesce(1).write.mode("append").parquet(scratch + "/src")
        facts.run_to_end(facts.undercut_alerts_stream(spark, scratch + "/src", _price_log(spark), scratch + "/out", scratch + "/cp"))
        rows = spark.read.schema(schemas.UNDERCUT_ALERTS).parquet(scratch + "/out").collect()
        return sorted((r.price_ts.day, r.rival_price) for r in rows)
    assert run(_quote(1, 7, "2024-03-07 00:00:00", 95)) == []
    assert run(_quote(1, 7, "2024-03-06 00:00:00", 70), _quote(1, 7, "2024-03-07 00:00:00", 60)) == [(6, 70.0), (7, 60.0)]
    assert run() == [(6, 70.0), (7, 60.0)]
    late = _quote(1, 7, "2024-03-02 00:00:00", 90), _quote(1, 7, "2024-03-06 00:00:00", 75), _quote(1, 7, "2024-03-07 00:00:00", 55)
    assert run(*late) == [(2, 90.0), (6, 70.0), (7, 55.0)]


def test_a_price_change_is_held_against_steady_skus(spark):
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=k) for k in range(20)]
    sold = lambda sku, day, qty: (sku * 100 + day, sku, ts(f"2024-03-{day:02d} 10:00:00"), SALE, qty, ts(f"2024-03-{day:02d} 10:00:00"))
    t = frames(spark, products=[product(1, 1), product(2, 2)], order_events=[sold(1, 3, 10), sold(1, 12, 8), sold(2, 4, 10), sold(2, 13, 5)])
    log = _price_log(spark, [_price(1, "2024-02-01 00:00:00", 100), _price(1, "2024-03-10 00:00:00", 120), _price(2, "2024-02-01 00:00:00", 30)])
    items = training_items(t.products(), t.brands(), t.product_types())
    row, = price_change_effect(t.order_events(), log, items, t.products(), days, 1, SALE).collect()
    assert (row.snapshot_date, row.sku, row.old_price, row.new_price) == (dt.date(2024, 3, 10), 1, 100.0, 120.0)
    assert (row.units_before, row.units_after, row.steady_skus, row.expected_units) == (10, 8, 1, 5.0)
    assert row.profit_gain == 8 * 70 - 5 * 50
