"""One price per SKU for the greatest total profit while total units stay near today's.

A SKU's efficient scenarios are those that some value per unit sold, on top of
profit, makes the best. Every SKU starts at its most profitable scenario. Steps
to the next efficient one are then taken over all SKUs, those that give up the
least profit for each unit gained first, until the units suffice. That is the
best plan but for the last step, which may gain more units than were wanted;
they are spent on whatever single changes still raise profit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.operators.stats import prefix_sums

_CHOICE = ["uplift_pct", "web_price", "predicted_sales", "profit"]


def _efficient(units: np.ndarray, profit: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Place, scenario, units gained and profit given up for each of them of one SKU's efficient scenarios."""
    at = int(np.lexsort((-units, -profit))[0])
    steps, worst = [(0, at, 0, -math.inf)], 0.0
    while (more := np.flatnonzero(units > units[at])).size:
        price = (profit[at] - profit[more]) / (units[more] - units[at])
        best = more[np.lexsort((units[more], price))[0]]
        worst = max(worst, float(price.min()))
        steps.append((len(steps), int(best), int(units[best] - units[at]), worst))
        at = best
    return steps


def _steps(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(sku, curve[at]["uplift_pct"], place, gained, price) for sku, curve in zip(batch["sku"], batch["curve"])
                for place, at, gained, price in _efficient(np.array([x["predicted_sales"] for x in curve]), np.array([x["profit"] for x in curve]))]
        yield pd.DataFrame(rows, columns=["sku", "uplift_pct", "place", "gained", "price"])


def _fitting(changes: DataFrame, order: list, units: str, most: float) -> DataFrame:
    """The first changes, in order, whose units stay within ``most`` together."""
    ranked = changes.withColumns({"all": F.lit(1), "order": F.struct(*order)})
    return prefix_sums(ranked, "all", "order", [units]).where(F.col(f"{units}_to") <= most)


def volume_safe_plan(curve: DataFrame, loss_share: float = 0.05) -> DataFrame:
    """One scenario of ``curve`` per SKU; total predicted units fall by at most ``loss_share`` of those at today's prices.

    ``curve`` has one row per SKU and uplift_pct, 0 among them. Scenarios without
    units or profit can't be chosen. No change of a single SKU's scenario raises
    total profit within the limit.
    """
    curve = curve.where("predicted_sales is not null and profit is not null").select("sku", *_CHOICE).checkpoint()
    today = curve.where("uplift_pct = 0").agg(F.coalesce(F.sum("predicted_sales"), F.lit(0))).first()[0]
    least = math.ceil(today - loss_share * abs(today) - 1e-6)
    steps = (curve.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct("uplift_pct", "predicted_sales", "profit"))).alias("curve"))
             .mapInPandas(_steps, "sku long, uplift_pct int, place int, gained long, price double").checkpoint())
    start = steps.where("place = 0").join(curve, ["sku", "uplift_pct"]).agg(F.coalesce(F.sum("predicted_sales"), F.lit(0))).first()[0]
    taken = steps.where("place = 0").select("sku", "place", "uplift_pct")
    if start < least:
        ranked = steps.where("place > 0").withColumns({"all": F.lit(1), "order": F.struct("price", "sku", "place")})
        wanted = prefix_sums(ranked, "all", "order", ["gained"]).where(F.col("gained_to") - F.col("gained") < least - start)
        taken = taken.unionByName(wanted.select("sku", "place", "uplift_pct"))
    chosen = (taken.groupBy("sku").agg(F.max_by("uplift_pct", "place").alias("uplift_pct"))
              .join(curve, ["sku", "uplift_pct"]).select("sku", *_CHOICE).checkpoint())
    while True:
        spare = chosen.agg(F.coalesce(F.sum("predicted_sales"), F.lit(0))).first()[0] - least
        now = chosen.select("sku", F.col("predicted_sales").alias("units_now"), F.col("profit").alias("profit_now"))
        better = (curve.join(now, "sku").where((F.col("profit") > F.col("profit_now")) & (F.col("units_now") - F.col("predicted_sales") <= spare))
                  .groupBy("sku").agg(F.max_by(F.struct(*_CHOICE, "units_now", "profit_now"), F.struct("profit", "predicted_sales")).alias("to"))
                  .select("sku", "to.*").withColumn("given_up", F.greatest(F.lit(0), F.col("units_now") - F.col("predicted_sales"))).checkpoint())
        if better.isEmpty():
            return chosen
        worth = (F.col("profit_now") - F.col("profit")) / F.greatest(F.lit(1), F.col("given_up"))
        changed = _fitting(better, [worth.alias("worth"), "sku"], "given_up", spare).select("sku", *_CHOICE).checkpoint()
        chosen = chosen.join(changed, "sku", "left_anti").unionByName(changed).checkpoint()
