"""The wide feature table: one row per (snapshot_date, sku) of a universe.

Every block is keyed by SKU (static blocks) or by (snapshot_date, SKU) (daily
blocks) and left-joined to the universe, so a SKU missing from a block gets
NULLs there, never 0, and no block can multiply rows. Static blocks are
joined once per SKU before the SKUs are fanned out to the snapshot days;
daily blocks are grouped on (snapshot_date, sku), so their joins reuse that
partitioning. All days of a run share one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.config import RunConfig
from demandlab.functions.time import date_array, weekday
from demandlab.operators.catalog import category_peer_feature, item_size
from demandlab.operators.clicks import click_features
from demandlab.operators.competitors import COMPETITOR_COLUMNS, competitor_stats
from demandlab.operators.price_periods import prices_at
from demandlab.operators.prices import PRICE_COLUMNS, price_as_of
from demandlab.operators.sales import WINDOW_COLUMNS, sales_windows
from demandlab.operators.universe import SIZE_COLUMNS
from demandlab.sources.schemas import FEATURE_COLUMNS
from demandlab.sources.tables import Inputs

KEYS = ["snapshot_date", "sku"]

# Feature blocks by name, with the columns each one adds, in table order.
BLOCK_COLUMNS = {
    "sales": ["sales"],
    "trailing_sales": list(WINDOW_COLUMNS),
    "price": list(PRICE_COLUMNS),
    "size": list(SIZE_COLUMNS),
    "day_of_week": ["day_of_week"],
    "competitor": list(COMPETITOR_COLUMNS),
    "category_peers": ["category_peer_qty"],
    "clicks": ["views_qty", "cart_qty"],
}
ALL_BLOCKS = tuple(BLOCK_COLUMNS)
WAREHOUSE_BLOCKS = tuple(b for b in ALL_BLOCKS if b != "clicks")

_TYPES = dict(FEATURE_COLUMNS)


def check_blocks(blocks) -> list[str]:
    chosen = list(dict.fromkeys(blocks))
    unknown = [b for b in chosen if b not in BLOCK_COLUMNS]
    if unknown:
        raise ValueError(f"unknown feature blocks: {unknown}; choose from {list(BLOCK_COLUMNS)}")
    return chosen


def feature_columns(blocks) -> list[str]:
    chosen = set(check_blocks(blocks))
    cols = [c for b in ALL_BLOCKS if b in chosen for c in BLOCK_COLUMNS[b]]
    return [name for name, _ in FEATURE_COLUMNS if name in KEYS or name in cols]


def feature_table(inputs: Inputs, items: DataFrame, days: list[dt.date], cfg: RunConfig,
                  blocks=ALL_BLOCKS, extra_blocks: tuple[DataFrame, ...] = (),
                  reuse_items: bool = True, stored_sums: DataFrame | None = None,
                  price_periods: DataFrame | None = None) -> DataFrame:
    """Build the feature rows of ``items``' SKUs for every day in ``days``.

    ``items`` is an item-level universe (sku, item_id, sizes); SKUs whose
    item_id is NULL are kept with NULL features. ``extra_blocks`` are caller
    frames keyed by (snapshot_date, sku), at most one row per key, whose other
    columns are appended after the built-in ones. ``stored_sums`` and
    ``price_periods`` are stored tables that stand in for the order log and the
    price log.
    """
    chosen = set(check_blocks(blocks))
    days = sorted(set(days))
    if reuse_items:
        # Every block joins the universe; materialise it once in the shared
        # checkpoint folder instead of re-deriving it from the catalogue per block.
        items = items.checkpoint(eager=True)
    skus = items.groupBy("sku").agg(F.max(F.col("item_id").isNotNull()).alias("_known"))
    if "size" in chosen:
        skus = skus.join(item_size(items), "sku", "left")
    if "category_peers" in chosen:
        skus = skus.join(category_peer_feature(inputs.nav_categories(), items), "sku", "left")
    effect = None if price_periods is None else prices_at(price_periods, days, items)
    static_prices = "price" in chosen and len(days) == 1
    if static_prices:
        # For one day the prices are static per SKU, and that block's day is a
        # constant the optimizer drops from the join keys. Joining it here, on
        # sku before the fan-out, keeps the wide rows from being re-partitioned
        # on sku alone and then back on (snapshot_date, sku).
        skus = skus.join(price_as_of(inputs.price_changes(), items, days, effect).drop("snapshot_date"), "sku", "left")
    frame = skus.withColumn("snapshot_date", F.explode(date_array(days)))

    wanted_sales = [c for b in ("sales", "trailing_sales") if b in chosen for c in BLOCK_COLUMNS[b]]
    if wanted_sales:
        sums = sales_windows(inputs.order_events(), items, days, cfg.n, cfg.sale_code, stored_sums=stored_sums)
        frame = frame.join(sums.select(*KEYS, *wanted_sales), KEYS, "left")
    if "price" in chosen and not static_prices:
        frame = frame.join(price_as_of(inputs.price_changes(), items, days, effect), KEYS, "left")
    if "competitor" in chosen:
        frame = frame.join(competitor_stats(inputs.competitor_quotes(), items, days), KEYS, "left")
    if "clicks" in chosen:
        clicks = click_features(inputs.site_events(), days).withColumnRenamed("event_date", "snapshot_date")
        frame = frame.join(clicks, KEYS, "left")
        for c in BLOCK_COLUMNS["clicks"]:
            frame = frame.withColumn(c, F.when(F.col("_known"), F.col(c)))
    if "day_of_week" in chosen:
        frame = frame.withColumn("day_of_week", weekday(F.col("snapshot_date")))

    out = [F.col(c).cast(_TYPES[c]).alias(c) for c in feature_columns(chosen)]
    extra_cols = []
    for block in extra_blocks:
        added = [c for c in block.columns if c not in KEYS]
        frame = frame.join(block, KEYS, "left")
        extra_cols.extend(F.col(c) for c in added)
    return frame.select(*out, *extra_cols)


def warehouse_features(inputs: Inputs, items: DataFrame, day: dt.date, cfg: RunConfig) -> DataFrame:
    """Every warehouse block (all but the clickstream) for one day."""
    return feature_table(inputs, items, [day], cfg, WAREHOUSE_BLOCKS)
