"""Checks of inputs, features, prices and the model that need no new model.

They show what the daily run would not tell by itself: input rows that joins
lose, predictors that look different on the pricing list than in training,
how demand really moved with price, where rivals' prices stand, and which
predictors the model leans on.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.keys import clean_sku
from demandlab.functions.sampling import row_hash
from demandlab.functions.time import at_midnight, midnight
from demandlab.operators import model as dm
from demandlab.operators import prices, sales
from demandlab.operators.stats import prefix_sums
from demandlab.sources.tables import Inputs

# Source column and the column it refers to.
REFERENCES = {
    "products.brand_id": "brands.brand_id",
    "products.type_id": "product_types.type_id",
    "order_events.item_id": "products.item_id",
    "price_changes.item_id": "products.item_id",
    "competitor_quotes.item_id": "products.item_id",
    "price_targets.sku": "products.sku",
    "nav_categories.sku": "products.sku",
    "site_events.object_key": "products.sku",
}

# Prices that differ by less are equal.
PRICE_TOLERANCE = 0.00005


def _names(frame: DataFrame, column: str, names) -> DataFrame:
    return frame.sparkSession.createDataFrame([(x,) for x in names], f"{column} string")


def _column(tables: Inputs, reference: str) -> DataFrame:
    table, column = reference.split(".")
    key = F.col(column)
    return tables.table(table).select((clean_sku(key) if column == "object_key" else key).alias("key"))


def reference_keys(tables: Inputs) -> DataFrame:
    """source, key, n (rows) and matched (whether the target has the key) for every key of every reference.

    Rows are counted per key before the join, so a key that holds a large part
    of a table is one row there. A missing key, or a product key that click
    cleaning rejects, is NULL and unmatched.
    """
    sources, targets = None, None
    for source, target in REFERENCES.items():
        counted = (_column(tables, source).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                   .select(F.lit(source).alias("source"), F.lit(target).alias("target"), "key", "n"))
        sources = counted if sources is None else sources.unionByName(counted)
    for target in sorted(set(REFERENCES.values())):
        known = _column(tables, target).where("key is not null").distinct().select(F.lit(target).alias("target"), "key")
        targets = known if targets is None else targets.unionByName(known)
    return (sources.join(targets.withColumn("found", F.lit(True)), ["target", "key"], "left")
            .select("source", "key", "n", F.coalesce("found", F.lit(False)).alias("matched")))


def reference_audit(keys: DataFrame) -> DataFrame:
    """Rows, rows without a key and rows whose key refers to nothing, for every reference."""
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    counts = keys.groupBy("source").agg(
        F.sum("n").alias("total_rows"), rows(F.col("key").isNull()).alias("missing_rows"),
        rows(F.col("key").isNotNull() & ~F.col("matched")).alias("unmatched_rows"))
    return _names(keys, "source", REFERENCES).join(counts, "source", "left").fillna(0)


def predictor_drift(training: DataFrame, scoring: DataFrame, predictors=dm.PREDICTORS) -> DataFrame:
    """How far each predictor's values differ between two sets of unimputed feature rows.

    NULL and NaN are missing values. The distance is the greatest difference
    between the two sets' shares of present values up to any value (the
    Kolmogorov-Smirnov statistic), with values rounded to 6 decimals. Shares of
    a set without rows are NULL, and so is the distance to one without values.
    """
    def long(frame: DataFrame, mark: int) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(p).alias("predictor"), F.round(F.col(p).cast("double"), 6).alias("value"))
                                     for p in predictors]))
        return frame.select(values.alias("x")).select("x.*", F.lit(1 - mark).alias("a"), F.lit(mark).alias("b"))

    value = F.when(~F.isnan("value"), F.col("value")).alias("value")
    counts = (long(training, 0).unionByName(long(scoring, 1)).groupBy("predictor", value)
              .agg(F.sum("a").alias("a"), F.sum("b").alias("b")).checkpoint())
    present = lambda c: F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(c))), F.lit(0)).alias(f"{c}_present")
    totals = counts.groupBy("predictor").agg(F.sum("a").alias("a_rows"), F.sum("b").alias("b_rows"), present("a"), present("b"))
    reached = prefix_sums(counts.where("value is not null"), "predictor", "value", ["a", "b"])
    share = lambda c: F.try_divide(F.col(f"{c}_to"), F.col(f"{c}_present"))
    distance = (reached.join(totals, "predictor").groupBy("predictor")
                .agg(F.max(F.abs(share("a") - share("b"))).alias("distance")))
    missing = lambda c: F.try_divide(F.col(f"{c}_rows") - F.col(f"{c}_present"), F.col(f"{c}_rows"))
    return (_names(training, "predictor", predictors).join(totals, "predictor", "left").join(distance, "predictor", "left")
            .select("predictor", missing("a").alias("training_null_share"), missing("b").alias("scoring_null_share"), "distance"))


def observed_elasticity(order_events: DataFrame, price_changes: DataFrame, items: DataFrame, products: DataFrame,
                        days: list[dt.date], n: int, sale_code: int) -> DataFrame:
    """Per product type, the slope of ln(1 + units) on ln(web price) with an intercept per SKU.

    An observation is a SKU on a day with a web price above 0; days without
    sales, and negative ones, have 0 units. Each SKU is first reduced to its
    own moments. A type in which no price changed has no slope.
    """
    seen = prices.price_as_of(price_changes, items, days).where("web_price > 0").select("snapshot_date", "sku", "web_price")
    units = sales.sales_windows(order_events, items, days, n, sale_code).select("snapshot_date", "sku", "sales")
    x, price = F.log("web_price"), F.round("web_price", 4)
    y = F.log1p(F.greatest(F.coalesce("sales", F.lit(0)), F.lit(0)).cast("double"))
    per_sku = (seen.join(units, ["snapshot_date", "sku"], "left").select("sku", price.alias("price"), x.alias("x"), y.alias("y"))
               .groupBy("sku").agg(F.count(F.lit(1)).alias("n"), (F.min("price") < F.max("price")).alias("varied"),
                                   (F.covar_pop("x", "y") * F.count(F.lit(1))).alias("xy"), (F.var_pop("x") * F.count(F.lit(1))).alias("xx")))
    first = items.groupBy("sku").agg(F.min("item_id").alias("item_id")).join(products.select("item_id", "type_id"), "item_id")
    slope = F.try_divide(F.sum("xy"), F.sum("xx"))
    return (per_sku.join(first, "sku").groupBy("type_id")
            .agg(F.sum("n").alias("observations"), F.count_if("varied").alias("varied_skus"), slope.alias("slope"))
            .select("type_id", "observations", "varied_skus", F.when(F.col("varied_skus") > 0, F.col("slope")).alias("elasticity")))


def rival_price_index(quotes: DataFrame, price_changes: DataFrame, items: DataFrame, days: list[dt.date]) -> DataFrame:
    """Per day and competitor, its lowest prices against ours over the SKUs both had a price for.

    A quote at midnight counts for the day it ends and the day it begins.
    Quotes are reduced to one per item, competitor and date before they are
    joined, so much-watched items do no harm. They meet their SKUs by a sorted
    join: Spark knows quotes by the size of their compressed files and would
    broadcast them, at many times that size in memory.
    """
    ts = F.col("price_ts")
    lowest = (quotes.where((ts >= midnight(min(days))) & (ts <= midnight(max(days) + dt.timedelta(days=1))))
              .where("price is not null and competitor_id is not null")
              .groupBy("item_id", "competitor_id", F.to_date(ts).alias("date"), at_midnight(ts).alias("at_midnight"))
              .agg(F.min("price").alias("price")))
    offsets = F.when(F.col("at_midnight"), F.array(F.lit(-1), F.lit(0))).otherwise(F.array(F.lit(0)))
    theirs = (lowest.hint("merge").join(items.where("item_id is not null").select("item_id", "sku"), "item_id")
              .withColumn("offset", F.explode(offsets)).withColumn("snapshot_date", F.date_add("date", F.col("offset")))
              .where(F.col("snapshot_date").isin(days))
              .groupBy("snapshot_date", "sku", "competitor_id").agg(F.min("price").cast("double").alias("theirs")))
    ours = (prices.price_as_of(price_changes, items, days).where("web_price > 0")
            .select("snapshot_date", "sku", F.col("web_price").alias("ours")))
    return (theirs.join(ours, ["snapshot_date", "sku"]).groupBy("snapshot_date", "competitor_id")
            .agg(F.count(F.lit(1)).alias("matched_skus"), F.count_if(F.col("ours") - F.col("theirs") > PRICE_TOLERANCE).alias("cheaper_skus"),
                 (F.lit(100.0) * F.sum("theirs") / F.sum("ours")).alias("price_index")))


def predictor_importance(model: Transformer, test: DataFrame, predictors: list[str], seed: int) -> DataFrame:
    """The model's mean absolute error on ``test``, and the same with one predictor's values dealt out anew.

    Rows get a random order that depends on the seed and their keys. For each
    predictor every row takes the value of the row a random number of places
    further on, so each value is used exactly once. All predictors are scored
    in one pass.
    """
    draw = row_hash(seed, F.col("snapshot_date"), F.col("sku"))
    ordered = prefix_sums(dm.with_label(test).withColumns({"all": F.lit(1), "draw": draw, "one": F.lit(1)}), "all", "draw", ["one"])
    placed = ordered.withColumn("place", F.col("one_to") - 1).drop("all", "draw", "one", "one_to").checkpoint()
    n = placed.count()
    chance = random.Random(seed)
    shifts = {p: chance.randrange(1, n) if n > 1 else 0 for p in predictors}
    given = F.explode(F.array(*[
        F.struct(F.lit(p).alias("predictor"), F.pmod(F.col("place") - F.lit(shift), F.lit(max(1, n))).alias("place"),
                 F.col(p).cast("double").alias("value")) for p, shift in shifts.items()]))
    dealt = placed.select(given.alias("x")).select("x.*").join(placed, "place")
    dealt = dealt.withColumns({p: F.when(F.col("predictor") == p, F.col("value")).otherwise(F.col(p).cast("double")) for p in predictors})
    error = F.avg(F.abs(F.col(dm.LABEL_COLUMN) - F.col("prediction")))
    mae = model.transform(placed).agg(error).first()[0]
    shuffled = model.transform(dealt).groupBy("predictor").agg(error.alias("mae_shuffled"))
    return (_names(test, "predictor", predictors).join(shuffled, "predictor", "left")
            .select("predictor", F.lit(mae).cast("double").alias("mae"), "mae_shuffled", (F.col("mae_shuffled") - F.lit(mae)).alias("mae_rise")))
