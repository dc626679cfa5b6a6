"""What prices did: the effect of each price change, and rival quotes that undercut the price of their moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators import prices, sales
from demandlab.operators.monitoring import PRICE_TOLERANCE

DAYS_BEFORE = 8
DAYS_AFTER = 6


def price_change_effect(order_events: DataFrame, price_changes: DataFrame, items: DataFrame, products: DataFrame,
                        days: list[dt.date], n: int, sale_code: int) -> DataFrame:
    """Units and profit around each price change, against SKUs of the same type whose price stayed put.

    A change on day D counts if the SKU has a price from D - 8 to D + 6 that
    differs between neighbouring days only from D - 1 to D. Units are compared
    over the seven days before D - 1, a day that saw both prices, and the seven
    from D on. ``expected_units`` are the units before, moved like those of the
    steady SKUs; without units to compare with they are NULL, and so is the
    gain. Steady SKUs are summed per type and day before they are joined.
    """
    seen = prices.price_as_of(price_changes, items, days).where("web_price is not null").select("snapshot_date", "sku", "web_price", "base_price")
    units = sales.sales_windows(order_events, items, days, n, sale_code).select("snapshot_date", "sku", "sales")
    by_day = Window.partitionBy("sku").orderBy("day")
    over = lambda first, last: by_day.rangeBetween(first, last)
    before = F.lag("web_price").over(by_day)
    count = lambda rows: F.coalesce(F.sum("units").over(rows), F.lit(0).cast("long"))
    around = (seen.join(units, ["snapshot_date", "sku"], "left")
              .withColumns({"day": F.unix_date("snapshot_date"), "units": F.coalesce("sales", F.lit(0))})
              .withColumns({"old_price": before, "moved": F.coalesce(F.abs(F.col("web_price") - before) > PRICE_TOLERANCE, F.lit(False)).cast("int")})
              .withColumns({"priced_days": F.count(F.lit(1)).over(over(-DAYS_BEFORE, DAYS_AFTER)),
                            "moves": F.sum("moved").over(over(1 - DAYS_BEFORE, DAYS_AFTER)),
                            "units_before": count(over(-DAYS_BEFORE, -2)), "units_after": count(over(0, DAYS_AFTER))})
              .where((F.col("priced_days") == DAYS_BEFORE + DAYS_AFTER + 1) & (F.col("moves") == F.col("moved")) & (F.col("moves") <= 1)))
    first = items.groupBy("sku").agg(F.min("item_id").alias("item_id")).join(products.select("item_id", "type_id"), "item_id")
    around = around.join(first.select("sku", "type_id"), "sku")
    steady = (around.where("moved = 0").groupBy("type_id", "snapshot_date")
              .agg(F.count(F.lit(1)).alias("steady_skus"), F.sum("units_before").alias("steady_before"), F.sum("units_after").alias("steady_after")))
    expected = F.when(F.col("steady_before") > 0, F.col("units_before") * F.col("steady_after") / F.col("steady_before")).cast("double")
    gain = (F.col("units_after") * (F.col("web_price") - F.col("base_price"))
            - F.col("expected_units") * (F.col("old_price") - F.col("base_price")))
    return (around.where("moved = 1").join(steady, ["type_id", "snapshot_date"], "left").withColumn("expected_units", expected)
            .select("snapshot_date", "sku", "old_price", F.col("web_price").alias("new_price"), "units_before", "units_after",
                    F.coalesce("steady_skus", F.lit(0).cast("long")).alias("steady_skus"), "expected_units", gain.alias("profit_gain")))


def undercut_quotes(quotes: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Rival quotes below the web price that the item had at the very moment of the quote.

    Quotes of one item, competitor and moment are one quote at their lowest
    price. The price of a moment is the last one set on that day up to it, or
    else the last one of an earlier day. Both are found by windows over quotes
    and prices in order of time, so that no quote is paired with more than one
    price; a window holds one item's rows of a day, or one row for each day.
    """
    lowest = (quotes.where("price is not null").groupBy("item_id", "competitor_id", F.col("price_ts").alias("ts"))
              .agg(F.min("price").cast("double").alias("rival_price")))
    ours = (prices.price_rows(price_changes).withColumnRenamed("moment", "ts")
            .join(lowest.select("item_id").distinct(), "item_id", "left_semi").withColumn("ours", F.lit(True)))
    both = lowest.unionByName(ours, allowMissingColumns=True).withColumn("date", F.to_date("ts"))
    order = ["ts", F.col("ours").desc_nulls_last(), "start_price", "web_price", "base_price"]
    # A price that is set to NULL is in effect too, so prices are carried in structs.
    price = F.when(F.col("ours"), F.struct("web_price"))
    today = F.last(price, ignorenulls=True).over(Window.partitionBy("item_id", "date").orderBy(*order))
    closing = both.groupBy("item_id", "date").agg(F.max(F.when(F.col("ours"), F.struct("ts", "start_price", "web_price", "base_price"))).alias("last"))
    earlier = Window.partitionBy("item_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    opening = closing.select("item_id", "date", F.last("last", ignorenulls=True).over(earlier)["web_price"].alias("opening"))
    judged = (both.withColumn("today", today).where("ours is null").join(opening, ["item_id", "date"])
              .withColumn("our_price", F.when(F.col("today").isNotNull(), F.col("today.web_price")).otherwise(F.col("opening")).cast("double")))
    under = F.lit(100.0) * (F.col("our_price") - F.col("rival_price")) / F.col("our_price")
    return (judged.where((F.col("our_price") > 0) & (F.col("our_price") - F.col("rival_price") > PRICE_TOLERANCE))
            .select("item_id", "competitor_id", F.col("ts").alias("price_ts"), "rival_price", "our_price", under.alias("undercut_pct")))
