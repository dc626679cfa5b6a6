"""Units sold per SKU over the label window and four trailing windows.

For snapshot day D and window unit N (all edges inclusive):

* label window: D 00:00 .. D+1 00:00, so an event at the next midnight counts
  for two days' labels;
* trailing window k = 1..4: (D - kN - 1) 00:00 .. (D - 1) 00:00, so windows
  are nested and day D-1 contributes only its first instant.

The ``closed=False`` option gives calendar windows instead: the label is day
D and window k is the kN whole days before D.

All days of a run are computed in one plan. Deduplicated sale events are
first reduced to partial sums per (item, calendar date, at-midnight flag);
each partial is then fanned out to the few snapshot days whose windows hold
it, and summed per (snapshot day, SKU). The only wide shuffle is the one that
removes repeated event copies by ``event_id``, whose keys are uniformly
spread; hot products are pre-aggregated before any shuffle on item or SKU.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.functions.time import at_midnight, lit_date

WINDOW_COLUMNS = ["sales_n", "sales_2n", "sales_3n", "sales_4n"]
SALES_COLUMNS = ["sales", *WINDOW_COLUMNS]


def sale_events(order_events: DataFrame, sale_code: int, lo: dt.datetime | None = None,
                hi: dt.datetime | None = None) -> DataFrame:
    """Sale rows, optionally inside the closed range [lo, hi] (copies kept)."""
    rows = order_events.where(F.col("action_type_id") == F.lit(sale_code))
    if lo is not None:
        rows = rows.where(F.col("event_ts") >= F.lit(lo).cast("timestamp_ntz"))
    if hi is not None:
        rows = rows.where(F.col("event_ts") <= F.lit(hi).cast("timestamp_ntz"))
    return rows


def distinct_events(events: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id; repeated deliveries are exact copies."""
    return events.dropDuplicates([key])


def sale_events_window(order_events: DataFrame, sale_code: int, lo: dt.datetime,
                       hi: dt.datetime) -> DataFrame:
    rows = sale_events(order_events, sale_code, lo, hi).select("event_id", "item_id", "event_ts", "qty")
    return distinct_events(rows)


def universe_fact_mapping(order_events: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct order events of universe items, labelled with the item's SKU."""
    events = distinct_events(order_events.select(
        "event_id", "item_id", "event_ts", "action_type_id", "qty"))
    keys = items.where(F.col("item_id").isNotNull()).select("item_id", "sku")
    return (events.join(keys, "item_id", "inner")
            .select("event_id", "sku", "item_id", "event_ts", "action_type_id", "qty"))


def event_span(days: list[dt.date], n: int) -> tuple[dt.datetime, dt.datetime]:
    """Closed time range holding every window of the given snapshot days."""
    first = min(days) - dt.timedelta(days=4 * n + 1)
    last = max(days) + dt.timedelta(days=1)
    return (dt.datetime.combine(first, dt.time()), dt.datetime.combine(last, dt.time()))


def daily_sale_partials(order_events: DataFrame, sale_code: int, days: list[dt.date],
                        n: int) -> DataFrame:
    """Sum and row count of distinct sale events per (item, date, at-midnight)."""
    lo, hi = event_span(days, n)
    return partial_sums(sale_events(order_events, sale_code, lo, hi))


def partial_sums(sales: DataFrame) -> DataFrame:
    """Sum and row count of the distinct events among sale rows per (item, date, at-midnight)."""
    ts = F.col("event_ts")
    return (distinct_events(sales.select("event_id", "item_id", "event_ts", "qty"))
            .groupBy("item_id", F.to_date(ts).alias("event_date"), at_midnight(ts).alias("at_midnight"))
            .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("rows")))


def _offsets(n: int, closed: bool, on_midnight: Column) -> Column:
    """Offsets D - event_date of the snapshot days a partial can reach."""
    last = 4 * n + 1 if closed else 4 * n
    if not closed:
        return F.sequence(F.lit(0), F.lit(last))
    return F.when(on_midnight, F.sequence(F.lit(-1), F.lit(last))).otherwise(
        F.array(F.lit(0), *[F.lit(k) for k in range(2, last + 1)]))


def _in_window(offset: Column, k: int, n: int, closed: bool) -> Column:
    if closed:
        return (offset >= 1) & (offset <= k * n + 1)
    return (offset >= 1) & (offset <= k * n)


def _in_label(offset: Column, closed: bool) -> Column:
    return offset <= 0 if closed else offset == 0


def sales_windows(order_events: DataFrame, items: DataFrame, days: list[dt.date], n: int,
                  sale_code: int, closed: bool = True, stored_sums: DataFrame | None = None) -> DataFrame:
    """Label and trailing sums per (snapshot_date, sku) for every given day.

    Besides the five sums, ``label_rows`` and ``window_rows`` count the sale
    rows (NULL quantities included) in the label window and in window 4, so
    callers can tell "no sale row" from "only NULL quantities". With
    ``stored_sums`` (see ``sale_sums``) the order log is not read.
    """
    if stored_sums is None:
        partials = daily_sale_partials(order_events, sale_code, days, n)
    else:
        lo, hi = event_span(days, n)
        partials = stored_sums.where(F.col("event_date").between(lit_date(lo.date()), lit_date(hi.date())))
    keys = items.where(F.col("item_id").isNotNull()).select("item_id", "sku")
    offset = F.col("offset")
    fanned = (partials.join(keys, "item_id", "inner")
              .withColumn("offset", F.explode(_offsets(n, closed, F.col("at_midnight"))))
              .withColumn("snapshot_date", F.date_add(F.col("event_date"), offset))
              .where(F.col("snapshot_date").isin(list(days))))
    label = _in_label(offset, closed)
    aggs = [F.sum(F.when(label, F.col("qty"))).alias("sales")]
    for k, name in enumerate(WINDOW_COLUMNS, start=1):
        aggs.append(F.sum(F.when(_in_window(offset, k, n, closed), F.col("qty"))).alias(name))
    aggs.append(F.sum(F.when(label, F.col("rows")).otherwise(0)).alias("label_rows"))
    aggs.append(F.sum(F.when(_in_window(offset, 4, n, closed), F.col("rows")).otherwise(0))
                .alias("window_rows"))
    return fanned.groupBy("snapshot_date", "sku").agg(*aggs)


def daily_sales_label(order_events: DataFrame, items: DataFrame, day: dt.date, n: int,
                      sale_code: int) -> DataFrame:
    """Units sold per SKU in the closed label window of ``day``."""
    sums = sales_windows(order_events, items, [day], n, sale_code)
    return sums.where(F.col("label_rows") > 0).select("sku", "sales")


def trailing_sales(order_events: DataFrame, items: DataFrame, day: dt.date, n: int,
                   sale_code: int) -> DataFrame:
    sums = sales_windows(order_events, items, [day], n, sale_code)
    return sums.where(F.col("window_rows") > 0).select("sku", *WINDOW_COLUMNS)


def sales_history(order_events: DataFrame, items: DataFrame, days: list[dt.date], n: int,
                  sale_code: int, closed: bool = True) -> DataFrame:
    """Rows where the label window or window 4 holds a sale row."""
    sums = sales_windows(order_events, items, days, n, sale_code, closed)
    return (sums.where((F.col("label_rows") > 0) | (F.col("window_rows") > 0))
            .select("snapshot_date", "sku", *SALES_COLUMNS))


def window_bounds(day: dt.date, n: int) -> dict[str, tuple[dt.datetime, dt.datetime]]:
    """The closed windows of ``day``, for documentation and checks."""
    out = {"sales": (dt.datetime.combine(day, dt.time()),
                     dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))}
    for k, name in enumerate(WINDOW_COLUMNS, start=1):
        out[name] = (dt.datetime.combine(day - dt.timedelta(days=k * n + 1), dt.time()),
                     dt.datetime.combine(day - dt.timedelta(days=1), dt.time()))
    return out


__all__ = [
    "sale_events", "distinct_events", "sale_events_window", "universe_fact_mapping",
    "daily_sale_partials", "sales_windows", "daily_sales_label", "trailing_sales",
    "sales_history", "window_bounds",
]


def daily_item_sales(order_events: DataFrame, sale_code: int) -> DataFrame:
    """Units and distinct sale events per (item_id, calendar date of event_ts).

    Calendar days are half-open. Works on batch and streaming frames alike.
    """
    rows = distinct_events(order_events.where(F.col("action_type_id") == F.lit(sale_code))
                           .select("event_id", "item_id", "event_ts", "qty"))
    return (rows.groupBy("item_id", F.to_date("event_ts").alias("event_date"))
            .agg(F.sum("qty").alias("units"), F.count(F.lit(1)).alias("events")))
