"""Prices in effect: an as-of join of snapshot midnights to the price log.

The row in effect at a midnight M is the log row with the greatest moment at
or before M; ties on moment go to the highest list price, then the highest
web price, then the highest cost, NULLs last. There is no lower bound on
history: a price set years ago still applies.

For many snapshot days the log is first reduced to one row per item and
"first midnight at or after the moment" (the row in effect at that midnight),
which bounds the rows per item by the number of days the log spans. A window
over those rows gives each one its validity interval, and each interval is
fanned out to the requested snapshot days it covers. A single day needs only
one grouped maximum. Both paths give the same rows. Intervals meet their SKUs
before they are fanned out: Spark estimates fanned rows at the size of the
intervals, and would broadcast them as if they were few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.prices import web_price
from demandlab.functions.time import date_array, first_midnight_at_or_after, midnight

PRICE_COLUMNS = ["base_price", "web_price", "start_price"]

# Preference among log rows for the same midnight, most important first.
_PREFERENCE = ["moment", "start_price", "web_price", "base_price"]


def price_rows(price_changes: DataFrame) -> DataFrame:
    """Every log row with its list price, cost and effective web price (decimals)."""
    return price_changes.select(
        "item_id", "moment",
        F.col("price").alias("start_price"),
        F.col("base_price"),
        web_price(F.col("price"), F.col("special_price"), F.col("discount_on_special"),
                  F.col("item_discount"), F.col("virtual_discount")).alias("web_price"))


def _as_double(frame: DataFrame, *skip: str) -> DataFrame:
    return frame.select([F.col(c).cast("double").alias(c) if c in PRICE_COLUMNS and c not in skip
                         else F.col(c) for c in frame.columns])


def web_price_rows(price_changes: DataFrame) -> DataFrame:
    rows = price_rows(price_changes)
    return _as_double(rows.select("item_id", "moment", "start_price", "base_price", "web_price"))


def _best_row():
    return F.max(F.struct(*[F.col(c) for c in _PREFERENCE])).alias("best")


def with_skus(rows: DataFrame, items: DataFrame | None) -> DataFrame:
    """The rows of the given items with their ``sku``, or all rows as they are where no items are given."""
    if items is None:
        return rows
    return rows.join(items.where(F.col("item_id").isNotNull()).select("item_id", "sku"), "item_id", "inner")


def prices_in_effect(price_changes: DataFrame, days: list[dt.date], items: DataFrame | None = None) -> DataFrame:
    """(snapshot_date, item_id) -> the log row in effect at that midnight (decimals).

    With ``items`` only theirs, each with its ``sku``.
    """
    days = sorted(set(days))
    sku = [] if items is None else ["sku"]
    rows = price_rows(price_changes).where(F.col("moment") <= midnight(days[-1]))
    if len(days) == 1:
        return (with_skus(rows.groupBy("item_id").agg(_best_row()), items)
                .select(F.lit(days[0]).cast("date").alias("snapshot_date"), "item_id", *sku, "best.*"))
    per_midnight = (rows
                    .groupBy("item_id", first_midnight_at_or_after(F.col("moment")).alias("valid_from"))
                    .agg(_best_row())
                    .select("item_id", "valid_from", "best.*"))
    later = Window.partitionBy("item_id").orderBy("valid_from")
    intervals = (per_midnight
                 .withColumn("valid_to", F.lead("valid_from").over(later))
                 .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(days[0]).cast("date"))))
    covered = F.filter(date_array(days), lambda d: (d >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    return (with_skus(intervals, items)
            .withColumn("snapshot_date", F.explode(covered))
            .select("snapshot_date", "item_id", *sku, *_PREFERENCE))


def latest_price_per_item(price_changes: DataFrame, day: dt.date) -> DataFrame:
    rows = prices_in_effect(price_changes, [day])
    return _as_double(rows.select("item_id", "moment", "start_price", "base_price", "web_price"))


def price_as_of(price_changes: DataFrame, items: DataFrame, days: list[dt.date], effect: DataFrame | None = None) -> DataFrame:
    """(snapshot_date, sku) -> prices of the SKU's smallest item that has a price row.

    ``effect`` may hold the items' prices on ``days``, with their SKUs, where they are known already; the price log is not read then.
    """
    effect = prices_in_effect(price_changes, days, items) if effect is None else effect
    smallest_item = F.min_by(F.struct(*[F.col(c) for c in PRICE_COLUMNS]), F.col("item_id")).alias("p")
    if len(set(days)) == 1:
        # One day: group on sku alone and attach the day afterwards, so the
        # block comes out partitioned by sku, the key it is joined on.
        picked = effect.groupBy("sku").agg(smallest_item).select(
            F.lit(min(days)).cast("date").alias("snapshot_date"), "sku", "p")
    else:
        picked = effect.groupBy("snapshot_date", "sku").agg(smallest_item)
    return _as_double(picked.select("snapshot_date", "sku", "p.*"))


def avg_discount(price_changes: DataFrame, items: DataFrame, day: dt.date, n: int) -> DataFrame:
    """Mean discount 100 * (1 - web/start) over the n midnights before ``day``.

    A midnight with a NULL price, or a zero list price, has no defined
    discount and is left out of the mean; SKUs with none are absent.
    """
    midnights = [day - dt.timedelta(days=j) for j in range(1, n + 1)]
    prices = price_as_of(price_changes, items, midnights)
    discount = F.lit(100.0) * (F.lit(1.0) - F.try_divide(F.col("web_price"), F.col("start_price")))
    defined = F.when(F.col("start_price") != 0, discount)
    return (prices.groupBy("sku").agg(F.avg(defined).alias("avg_discount_n"))
            .where(F.col("avg_discount_n").isNotNull()))
