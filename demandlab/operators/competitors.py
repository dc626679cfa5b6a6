"""Competitor price statistics per SKU and snapshot day.

Quotes of day D are those with D 00:00 <= price_ts <= D+1 00:00 (both
inclusive), so a quote exactly at midnight counts for two days. Quotes are
reduced to partial count/min/max/sum per (item, date, at-midnight) before any
shuffle on item or SKU, then fanned out to the one or two days they belong to.
The mean is the exact decimal sum over the count, cast to double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.functions.time import at_midnight, midnight

COMPETITOR_COLUMNS = ["competitor_qty", "min_competitor_price", "avg_competitor_price",
                      "max_competitor_price"]


def quote_partials(quotes: DataFrame, first_day: dt.date | None = None,
                   last_day: dt.date | None = None) -> DataFrame:
    rows = quotes
    if first_day is not None:
        rows = rows.where(F.col("price_ts") >= midnight(first_day))
    if last_day is not None:
        rows = rows.where(F.col("price_ts") <= midnight(last_day + dt.timedelta(days=1)))
    ts = F.col("price_ts")
    return (rows.groupBy("item_id", F.to_date(ts).alias("quote_date"), at_midnight(ts).alias("at_midnight"))
            .agg(F.count("price").alias("n_price"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), F.sum("price").alias("sum_price"),
                 F.count(F.lit(1)).alias("rows")))


def competitor_stats(quotes: DataFrame, items: DataFrame, days: list[dt.date]) -> DataFrame:
    """(snapshot_date, sku) with at least one quote -> count, min, mean, max."""
    days = sorted(set(days))
    partials = quote_partials(quotes, days[0], days[-1])
    keys = items.where(F.col("item_id").isNotNull()).select("item_id", "sku")
    offsets = F.when(F.col("at_midnight"), F.array(F.lit(-1), F.lit(0))).otherwise(F.array(F.lit(0)))
    fanned = (partials.join(keys, "item_id", "inner")
              .withColumn("offset", F.explode(offsets))
              .withColumn("snapshot_date", F.date_add(F.col("quote_date"), F.col("offset")))
              .where(F.col("snapshot_date").isin(days)))
    n_price = F.sum("n_price")
    return (fanned.groupBy("snapshot_date", "sku")
            .agg(n_price.alias("competitor_qty"),
                 F.min("min_price").cast("double").alias("min_competitor_price"),
                 (F.sum("sum_price").cast("double") / F.when(n_price > 0, n_price))
                 .alias("avg_competitor_price"),
                 F.max("max_price").cast("double").alias("max_competitor_price")))


def daily_quote_stats(quotes: DataFrame) -> DataFrame:
    """Per (item_id, calendar day) over half-open days: count, min, mean, max."""
    n_price = F.count("price")
    return (quotes.groupBy("item_id", F.to_date("price_ts").alias("quote_date"))
            .agg(n_price.alias("competitor_qty"),
                 F.min("price").cast("double").alias("min_price"),
                 (F.sum("price").cast("double") / F.when(n_price > 0, n_price)).alias("avg_price"),
                 F.max("price").cast("double").alias("max_price")))
