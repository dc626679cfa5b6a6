import datetime as dt

from demandlab.functions.keys import clean_sku
from demandlab.operators import catalog, clicks, competitors
from demandlab.operators.universe import scoring_items, training_items
from helpers import frames, money, product, ts
from pyspark.sql import functions as F

DAY = dt.date(2024, 3, 1)


def test_competitor_counts_non_null_prices(spark):
    quotes = [(1, 7, ts("2024-03-01 10:00:00"), money(10)), (1, 8, ts("2024-03-01 11:00:00"), money(20)),
              (1, 9, ts("2024-03-01 12:00:00"), None), (2, 7, ts("2024-03-01 12:00:00"), None),
              (3, 7, ts("2024-03-02 00:00:00"), money(30)), (3, 7, ts("2024-03-02 00:00:01"), money(99))]
    t = frames(spark, products=[product(1, 100), product(2, 200), product(3, 300), product(4, 400)],
               competitor_quotes=quotes)
    items = training_items(t.products(), t.brands(), t.product_types())
    got = {r.sku: (r.competitor_qty, r.min_competitor_price, r.avg_competitor_price, r.max_competitor_price)
           for r in competitors.competitor_stats(t.competitor_quotes(), items, [DAY]).collect()}
    assert got == {100: (2, 10.0, 15.0, 20.0), 200: (0, None, None, None), 300: (1, 30.0, 30.0, 30.0)}


def test_category_peers_count_universe_skus_once(spark):
    nav = [(1, 900), (2, 900), (3, 900), (1, 901), (4, 901), (1, 900)]
    t = frames(spark, products=[product(11, 1), product(12, 2), product(13, 3), product(14, 4, enabled=False)],
               nav_categories=nav)
    items = training_items(t.products(), t.brands(), t.product_types())
    peers = {(r.sku, r.category_id): r.peer_qty
             for r in catalog.category_peers(t.nav_categories(), items).collect()}
    assert peers == {(1, 900): 3, (2, 900): 3, (3, 900): 3, (1, 901): 1}
    feature = {r.sku: r.category_peer_qty
               for r in catalog.category_peer_feature(t.nav_categories(), items).collect()}
    assert feature[1] == 3


def test_key_cleaning_accepts_only_integer_text(spark):
    # Keys as a web page might send them, made up for the test.
    accepted = {"123": 123, " 42 ": 42, "007": 7, "-5": -5, "9007199254740993": 9007199254740993,
                "-9223372036854775808": -9223372036854775808, "9223372036854775806": 9223372036854775806}
    rejected = ["abc", "", "   ", None, "12.7", "1e3", "9223372036854775807", "9223372036854775808",
                "３００", "+5", "1 2", "99999999999999999999999", "12\n"]
    frame = spark.createDataFrame([(k,) for k in list(accepted) + rejected], "k string")
    got = {r.k: r.sku for r in frame.select("k", clean_sku(F.col("k")).alias("sku")).collect()}
    assert {k: got[k] for k in accepted} == accepted
    assert all(got[k] is None for k in rejected)


def test_views_without_cart_events_leave_cart_null(spark):
    events = [(1, ts("2024-03-01 10:00:00"), DAY, 50, "view", "100"),
              (2, ts("2024-03-01 10:01:00"), DAY, 50, "to_cart", "0100"),
              (2, ts("2024-03-01 10:01:00"), DAY, 50, "to_cart", "0100"),
              (3, ts("2024-03-01 10:02:00"), DAY, None, "increment", " 100"),
              (4, ts("2024-03-01 10:03:00"), DAY, 51, "view", "200"),
              (5, ts("2024-03-01 10:04:00"), DAY, None, "error", "300"),
              (6, ts("2024-03-01 10:05:00"), DAY, 52, "view", "junk")]
    t = frames(spark, site_events=events)
    got = {r.sku: (r.views_qty, r.cart_qty) for r in clicks.click_features(t.site_events(), [DAY]).collect()}
    assert got == {100: (2, 2), 200: (1, None), 300: (0, None)}
    rejected = clicks.rejected_key_counts(t.site_events()).collect()
    assert [(r.event_date, r.rejected_events) for r in rejected] == [(DAY, 1)]


def test_scoring_items_keep_unknown_skus(spark):
    t = frames(spark, products=[product(1, 100, brand_id=99), product(2, 200)], price_targets=[(100,), (100,),
                                                                                              (300,), (200,)])
    rows = sorted((r.sku, r.item_id, r.brand_name) for r in
                  scoring_items(t.price_targets(), t.products(), t.brands(), t.product_types()).collect())
    assert rows == [(100, 1, None), (200, 2, "Brand"), (300, None, None)]
    training = training_items(t.products(), t.brands(), t.product_types()).collect()
    assert [r.sku for r in training] == [200]


def test_click_copies_are_dropped_after_events_are_dealt_by_id(spark):
    day = dt.date(2024, 3, 1)
    seen = spark.createDataFrame([(k % 50, day, k % 50, "view", "7") for k in range(100)],
                                 "event_id long, event_date date, page_view_id long, action_type string, object_key string")
    got = clicks.click_features(seen)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate [event_id") < plan.index("RepartitionByExpression [event_id")
    assert [tuple(r) for r in got.collect()] == [(day, 7, 50, None)]
