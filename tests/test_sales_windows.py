import datetime as dt

from demandlab.operators import sales
from demandlab.operators.universe import training_items
from helpers import frames, product, ts

SALE = 1
OTHER = 2


def _inputs(spark):
    events = [
        (1, 10, ts("2024-01-02 23:59:59"), SALE, 1),
        (2, 10, ts("2024-01-03 00:00:00"), SALE, 2),
        (3, 10, ts("2024-01-04 12:00:00"), SALE, 4),
        (4, 10, ts("2024-01-05 12:00:00"), SALE, 8),
        (5, 10, ts("2024-01-06 00:00:00"), SALE, 16),
        (6, 10, ts("2024-01-07 00:00:00"), SALE, 32),
        (7, 10, ts("2024-01-07 12:00:00"), SALE, 64),
        (8, 10, ts("2024-01-08 00:00:00"), SALE, 128),
        (9, 10, ts("2024-01-09 00:00:00"), SALE, 256),
        (10, 10, ts("2024-01-09 00:00:01"), SALE, 512),
        (11, 10, ts("2024-01-08 12:00:00"), OTHER, 1024),
        (8, 10, ts("2024-01-08 00:00:00"), SALE, 128),  # a repeated delivery of event 8
    ]
    rows = [(e, i, t, a, q, t) for e, i, t, a, q in events]
    t = frames(spark, products=[product(10, 500)], order_events=rows)
    return t, training_items(t.products(), t.brands(), t.product_types())


def test_closed_windows_follow_the_hand_worked_edges(spark):
    t, items = _inputs(spark)
    day = dt.date(2024, 1, 8)
    row = sales.sales_windows(t.order_events(), items, [day], 1, SALE).collect()[0]
    assert (row.sales, row.sales_n, row.sales_2n, row.sales_3n, row.sales_4n) == (384, 48, 56, 60, 62)


def test_half_open_windows_give_each_event_one_day(spark):
    t, items = _inputs(spark)
    day = dt.date(2024, 1, 8)
    row = sales.sales_windows(t.order_events(), items, [day], 1, SALE, closed=False).collect()[0]
    assert (row.sales, row.sales_n, row.sales_2n, row.sales_3n, row.sales_4n) == (128, 96, 112, 120, 124)


def test_many_days_equal_single_day_runs(spark):
    t, items = _inputs(spark)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(12)]
    together = {(r.snapshot_date, r.sku): r.asDict() for r in
                sales.sales_windows(t.order_events(), items, days, 2, SALE).collect()}
    alone = {}
    for day in days:
        for r in sales.sales_windows(t.order_events(), items, [day], 2, SALE).collect():
            alone[(r.snapshot_date, r.sku)] = r.asDict()
    assert together == alone


def test_label_rows_with_only_null_quantities_give_null_sales(spark):
    rows = [(1, 10, ts("2024-01-08 10:00:00"), SALE, None, ts("2024-01-08 10:00:00"))]
    t = frames(spark, products=[product(10, 500)], order_events=rows)
    items = training_items(t.products(), t.brands(), t.product_types())
    got = sales.daily_sales_label(t.order_events(), items, dt.date(2024, 1, 8), 1, SALE).collect()
    assert [(r.sku, r.sales) for r in got] == [(500, None)]


def test_skus_with_two_items_sum_their_facts(spark):
    rows = [(1, 10, ts("2024-01-08 10:00:00"), SALE, 3, ts("2024-01-08 10:00:00")),
            (2, 11, ts("2024-01-08 11:00:00"), SALE, 4, ts("2024-01-08 11:00:00")),
            (3, 12, ts("2024-01-08 11:00:00"), SALE, 100, ts("2024-01-08 11:00:00"))]
    t = frames(spark, products=[product(10, 500), product(11, 500), product(12, 501, enabled=False)],
               order_events=rows)
    items = training_items(t.products(), t.brands(), t.product_types())
    got = sales.daily_sales_label(t.order_events(), items, dt.date(2024, 1, 8), 1, SALE).collect()
    assert [(r.sku, r.sales) for r in got] == [(500, 7)]
