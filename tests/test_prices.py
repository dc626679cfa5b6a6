import datetime as dt

import pytest

from demandlab.config import RunConfig
from demandlab.operators import monitoring, prices, repricing
from demandlab.operators.assembly import feature_table
from demandlab.operators.universe import training_items
from helpers import frames, money, pct, product, ts


def _row(item, moment, price, base=60, special=None, switch=None, item_disc=None, virt=None):
    return (item, ts(moment), money(price), money(base), money(special), pct(switch), pct(item_disc), pct(virt))


@pytest.mark.parametrize("price,special,switch,item_disc,virt,expected", [
    (100, None, None, 10, 5, 90.0),
    (100, 0, 1, 0, 5, 95.0),
    (100, None, None, None, None, 100.0),
    (100, None, None, -3, 20, 80.0),
    (100, 80, 1, 10, None, 72.0),
    (100, 80, 0, 10, None, 80.0),
    (100, 80, None, 10, None, None),
])
def test_web_price_branches(spark, price, special, switch, item_disc, virt, expected):
    t = frames(spark, price_changes=[_row(1, "2024-01-01 00:00:00", price, 60, special, switch, item_disc, virt)])
    got = prices.web_price_rows(t.price_changes()).collect()[0]
    assert got.web_price == expected
    assert got.start_price == float(price)


def _as_of(spark, rows, day=dt.date(2024, 3, 1)):
    t = frames(spark, products=[product(1, 100)], price_changes=rows)
    items = training_items(t.products(), t.brands(), t.product_types())
    return prices.price_as_of(t.price_changes(), items, [day]).collect()


def test_row_at_midnight_wins_over_older_and_later_rows(spark):
    rows = [_row(1, "2024-01-21 10:00:00", 10), _row(1, "2024-03-01 00:00:00", 20),
            _row(1, "2024-03-01 00:00:01", 30)]
    assert [r.start_price for r in _as_of(spark, rows)] == [20.0]


def test_old_row_applies_without_lower_bound(spark):
    rows = [_row(1, "2020-01-21 10:00:00", 10), _row(1, "2024-03-01 00:00:01", 30)]
    assert [r.start_price for r in _as_of(spark, rows)] == [10.0]


def test_no_row_before_the_day_means_no_price(spark):
    assert _as_of(spark, [_row(1, "2024-03-01 00:00:01", 30)]) == []


def test_newest_row_with_null_web_price_stays_null(spark):
    rows = [_row(1, "2024-01-01 00:00:00", 100), _row(1, "2024-02-01 00:00:00", 100, special=80)]
    got = _as_of(spark, rows)
    assert got[0].web_price is None and got[0].start_price == 100.0


def test_ties_on_moment_prefer_the_highest_price(spark):
    rows = [_row(1, "2024-02-01 00:00:00", 100), _row(1, "2024-02-01 00:00:00", 120),
            _row(1, "2024-02-01 00:00:00", 120, base=None)]
    got = _as_of(spark, rows)
    assert (got[0].start_price, got[0].base_price) == (120.0, 60.0)


def test_many_days_equal_single_days(spark):
    rows = [_row(1, "2024-01-05 13:00:00", 10), _row(1, "2024-01-07 00:00:00", 11),
            _row(1, "2024-01-07 00:00:00", 12), _row(1, "2024-01-09 08:00:00", 13),
            _row(1, "2024-01-09 09:00:00", 14), _row(1, "2024-01-15 00:00:00", 15)]
    t = frames(spark, products=[product(1, 100), product(2, 100)], price_changes=rows)
    items = training_items(t.products(), t.brands(), t.product_types())
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(20)]
    together = sorted(prices.price_as_of(t.price_changes(), items, days).collect())
    alone = sorted(r for d in days for r in prices.price_as_of(t.price_changes(), items, [d]).collect())
    assert together == alone and len(together) == 15


def _fanned_into_joins(plan, found):
    """Whether the plan's rows come fanned out, not grouped since; joins that could broadcast such rows go to ``found``."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    fanned = [_fanned_into_joins(c, found) for c in children]
    if plan.nodeName() == "Join":
        outer = plan.joinType().toString() == "LeftOuter"
        found += [plan.toString()] if any(fanned[1:] if outer else fanned) else []
    return plan.nodeName() == "Generate" or (plan.nodeName() != "Aggregate" and any(fanned))


def fanned_into_joins(frame):
    """Joins that could broadcast rows fanned out to days, which Spark takes to be as few as they were before."""
    found = []
    _fanned_into_joins(frame._jdf.queryExecution().optimizedPlan(), found)
    return found


MONTH = [dt.date(2024, 3, d) for d in range(1, 31)]


def _one_product(spark):
    t = frames(spark, products=[product(1, 100)], price_changes=[_row(1, "2024-02-01 00:00:00", 100)])
    return t, training_items(t.products(), t.brands(), t.product_types())


def test_price_history_meets_its_skus_before_it_is_fanned_out(spark):
    t, items = _one_product(spark)
    got = prices.price_as_of(t.price_changes(), items, MONTH)
    assert fanned_into_joins(got) == []
    assert sorted(r.snapshot_date for r in got.collect()) == MONTH


def test_observed_elasticity_broadcasts_no_fanned_prices(spark):
    t, items = _one_product(spark)
    sold = spark.createDataFrame([(1, 1, ts("2024-03-02 10:00:00"), 1, 2)], "event_id long, item_id long, event_ts timestamp_ntz, action_type_id int, qty int")
    assert fanned_into_joins(monitoring.observed_elasticity(sold, t.price_changes(), items, t.products(), MONTH, 1, 1)) == []


def test_price_change_effect_broadcasts_no_fanned_prices(spark):
    t, items = _one_product(spark)
    sold = spark.createDataFrame([(1, 1, ts("2024-03-02 10:00:00"), 1, 2)], "event_id long, item_id long, event_ts timestamp_ntz, action_type_id int, qty int")
    assert fanned_into_joins(repricing.price_change_effect(sold, t.price_changes(), items, t.products(), MONTH, 1, 1)) == []


def test_rival_price_index_broadcasts_no_fanned_prices(spark):
    t, items = _one_product(spark)
    quotes = frames(spark, competitor_quotes=[(1, 7, ts("2024-03-02 10:00:00"), money(90))]).competitor_quotes()
    assert fanned_into_joins(monitoring.rival_price_index(quotes, t.price_changes(), items, MONTH)) == []


def _broadcast_columns(node):
    """The columns of every table that the plan sends whole to all executors."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    own = [node.output().toString()] if node.nodeName() == "BroadcastExchange" else []
    return own + [x for c in children for x in _broadcast_columns(c)]


def test_rival_price_index_broadcasts_no_quotes(spark):
    t, items = _one_product(spark)
    quotes = frames(spark, competitor_quotes=[(1, 7, ts("2024-03-02 10:00:00"), money(90))]).competitor_quotes()
    found = monitoring.rival_price_index(quotes, t.price_changes(), items, MONTH)
    sent = _broadcast_columns(found._jdf.queryExecution().executedPlan().initialPlan())
    assert not [x for x in sent if "competitor_id" in x]
    assert [tuple(r)[1:4] for r in found.collect()] == [(7, 1, 1)]


def test_features_of_many_days_broadcast_no_fanned_prices(spark):
    t, items = _one_product(spark)
    assert fanned_into_joins(feature_table(t, items, MONTH, RunConfig(), ["price"], reuse_items=False)) == []
