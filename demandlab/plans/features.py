"""Jobs that build universes, feature blocks and the wide feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.config import RunConfig
from demandlab.operators import catalog, clicks, competitors, prices, sales
from demandlab.operators import universe as uni
from demandlab.operators.assembly import feature_table, warehouse_features
from demandlab.plans.common import (DEFAULT, HISTORY_OFFSETS, SPAN_OFFSETS, inputs, scoring_items,
                                    store, training_items, yesterday)
from demandlab.sources.schemas import FEATURE_SCHEMA
from demandlab.sources.sinks import read_days, write_days


def sellable_products(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return uni.sellable_products(inputs(spark, data_dir).products())


def training_universe(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return uni.training_universe(t.products(), t.brands(), t.product_types())


def scoring_universe(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return uni.scoring_universe(t.price_targets(), t.products(), t.brands(), t.product_types())


def capped_universe(spark: SparkSession, data_dir: str, n: int = 100, cfg: RunConfig = DEFAULT) -> DataFrame:
    return uni.capped_universe(training_universe(spark, data_dir, cfg=cfg), n)


def universe_by_day(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return uni.universe_by_day(training_universe(spark, data_dir, cfg=cfg), cfg.snapshots(HISTORY_OFFSETS))


def sale_events_window(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    lo, hi = (dt.datetime.combine(cfg.snapshot(d), dt.time()) for d in (2, 1))
    return sales.sale_events_window(inputs(spark, data_dir).order_events(), cfg.sale_code, lo, hi)


def universe_fact_mapping(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return sales.universe_fact_mapping(t.order_events(), training_items(t))


def daily_sales_label(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return sales.daily_sales_label(t.order_events(), training_items(t), yesterday(cfg), cfg.n,
                                   cfg.sale_code)


def trailing_sales(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return sales.trailing_sales(t.order_events(), training_items(t), yesterday(cfg), cfg.n,
                                cfg.sale_code)


def half_open_window_features(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    rows = sales.sales_history(t.order_events(), training_items(t), [yesterday(cfg)], cfg.n,
                               cfg.sale_code, closed=False)
    return rows.drop("snapshot_date")


def sales_windows_history(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return sales.sales_history(t.order_events(), training_items(t), cfg.snapshots(SPAN_OFFSETS),
                               cfg.n, cfg.sale_code)


def web_price_rows(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return prices.web_price_rows(inputs(spark, data_dir).price_changes())


def latest_price_per_item(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return prices.latest_price_per_item(inputs(spark, data_dir).price_changes(), yesterday(cfg))


def price_as_of(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return prices.price_as_of(t.price_changes(), training_items(t), [yesterday(cfg)]).drop("snapshot_date")


def price_as_of_history(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return prices.price_as_of(t.price_changes(), training_items(t), cfg.snapshots(SPAN_OFFSETS))


def avg_discount(spark: SparkSession, data_dir: str, n: int = 7, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return prices.avg_discount(t.price_changes(), training_items(t), yesterday(cfg), n)


def competitor_price_stats(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return competitors.competitor_stats(t.competitor_quotes(), training_items(t), [yesterday(cfg)]) \
        .drop("snapshot_date")


def competitor_stats_history(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return competitors.competitor_stats(t.competitor_quotes(), training_items(t),
                                        cfg.snapshots(SPAN_OFFSETS))


def item_size_block(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return catalog.item_size(training_items(inputs(spark, data_dir)))


def day_of_week_block(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    rows = feature_table(t, training_items(t), [yesterday(cfg)], cfg, ["day_of_week"])
    return rows.select("sku", "day_of_week")


def category_universe_counts(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return catalog.category_universe_counts(t.nav_categories(), training_items(t))


def category_peers(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return catalog.category_peers(t.nav_categories(), training_items(t))


def click_day_scan(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return clicks.click_day_scan(inputs(spark, data_dir).site_events(), yesterday(cfg))


def click_key_cleaning(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Events with a usable product key; how many had none is stored for each date under ``click_key_rejects``."""
    events = inputs(spark, data_dir).site_events()
    write_days(clicks.rejected_key_counts(events), store(spark, data_dir, "click_key_rejects"), "event_date")
    return clicks.clean_click_keys(events)


def cart_events(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return clicks.cart_events(inputs(spark, data_dir).site_events())


def views_per_sku(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return clicks.views_per_sku(inputs(spark, data_dir).site_events(), yesterday(cfg))


def cart_adds_per_sku(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return clicks.cart_adds_per_sku(inputs(spark, data_dir).site_events(), yesterday(cfg))


def click_features(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return clicks.click_features(inputs(spark, data_dir).site_events())


def warehouse_feature_assembly(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return warehouse_features(t, training_items(t), yesterday(cfg), cfg)


def build_training_features(spark: SparkSession, data_dir: str, offsets=(1,), cfg: RunConfig = DEFAULT) -> DataFrame:
    """The training feature table for the given day offsets (not stored)."""
    t = inputs(spark, data_dir)
    return feature_table(t, training_items(t), cfg.snapshots(offsets), cfg)


def build_scoring_features(spark: SparkSession, data_dir: str, offsets=(1,), cfg: RunConfig = DEFAULT) -> DataFrame:
    """The pricing list's feature table for the given day offsets (not stored)."""
    t = inputs(spark, data_dir)
    return feature_table(t, scoring_items(t), cfg.snapshots(offsets), cfg)


def _store_and_read(spark: SparkSession, data_dir: str, frame: DataFrame, name: str,
                    days: list[dt.date]) -> DataFrame:
    path = store(spark, data_dir, name)
    write_days(frame, path)
    stored = read_days(spark, path, FEATURE_SCHEMA)
    return stored.where(F.col("snapshot_date").isin(days)).select(*frame.columns)


def daily_training_features(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Yesterday's training features, written to the day-partitioned feature table."""
    frame = build_training_features(spark, data_dir, (1,), cfg=cfg)
    return _store_and_read(spark, data_dir, frame, "training_features", [yesterday(cfg)])


def scoring_features(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Yesterday's features of the pricing list, written to the scoring table."""
    return _store_and_read(spark, data_dir, build_scoring_features(spark, data_dir, cfg=cfg), "scoring_features",
                           [yesterday(cfg)])


def feature_history_build(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Eight snapshot days in one plan, written partitioned by snapshot_date."""
    frame = build_training_features(spark, data_dir, HISTORY_OFFSETS, cfg=cfg)
    return _store_and_read(spark, data_dir, frame, "feature_history", cfg.snapshots(HISTORY_OFFSETS))


def feature_subset(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = inputs(spark, data_dir)
    return feature_table(t, training_items(t), [yesterday(cfg)], cfg, ["sales", "price", "clicks"])


def custom_feature_block(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The feature table with a caller block appended: a one-week cart-to-view ratio.

    The extra block is computed from the clickstream by the caller and keyed
    by (snapshot_date, sku); the built-in blocks are untouched.
    """
    t = inputs(spark, data_dir)
    day = yesterday(cfg)
    week = [day - dt.timedelta(days=j) for j in range(7)]
    weekly = (clicks.click_features(t.site_events(), week)
              .groupBy("sku")
              .agg(F.sum("views_qty").alias("views_7d"), F.sum("cart_qty").alias("carts_7d"))
              .select(F.lit(day).cast("date").alias("snapshot_date"), "sku", "views_7d", "carts_7d",
                      F.try_divide(F.col("carts_7d").cast("double"), F.col("views_7d"))
                      .alias("cart_rate_7d")))
    return feature_table(t, training_items(t), [day], cfg, extra_blocks=(weekly,))
