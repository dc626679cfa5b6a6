"""Clickstream blocks: page activity and cart additions per day and SKU.

Keys are cleaned before grouping, so '007' and '7' land in one group, and an
event id counts once. Views are events of any action type that carry a page
view id; cart additions are 'to_cart' and 'increment' events. A SKU with
events but no cart addition has a NULL cart count, never 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.config import CART_ACTIONS
from demandlab.functions.keys import clean_sku
from demandlab.operators.sales import distinct_events


def click_day_scan(site_events: DataFrame, day: dt.date) -> DataFrame:
    """Events of one calendar date, copies kept.

    The equality on ``event_date`` prunes date partitions of a partitioned
    table and is pushed into the Parquet reader otherwise.
    """
    return site_events.where(F.col("event_date") == F.lit(day).cast("date"))


def events_on(site_events: DataFrame, days: list[dt.date] | None) -> DataFrame:
    if days is None:
        return site_events
    return site_events.where(F.col("event_date").isin(sorted(set(days))))


def clean_click_keys(site_events: DataFrame) -> DataFrame:
    """Events whose key is an accepted integer, with that integer as ``sku``."""
    return (site_events
            .withColumn("sku", clean_sku(F.col("object_key")))
            .where(F.col("sku").isNotNull())
            .select("event_id", "event_date", "page_view_id", "action_type", "sku"))


def rejected_key_counts(site_events: DataFrame) -> DataFrame:
    """Side output of key cleaning: rejected events per event_date."""
    return (site_events.where(clean_sku(F.col("object_key")).isNull())
            .groupBy("event_date").agg(F.count(F.lit(1)).alias("rejected_events")))


def cart_events(site_events: DataFrame) -> DataFrame:
    """Raw events that add a product to the cart, copies kept, keys as sent."""
    return (site_events.where(F.col("action_type").isin(*CART_ACTIONS))
            .select("event_id", "event_date", "page_view_id", "object_key"))


def click_counts(cleaned: DataFrame) -> DataFrame:
    """Group cleaned, deduplicated events into the clickstream block."""
    return (cleaned.groupBy("event_date", "sku")
            .agg(F.count("page_view_id").alias("views_qty"),
                 F.sum(F.when(F.col("is_cart"), F.lit(1))).cast("bigint").alias("cart_qty")))


def click_features(site_events: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """(event_date, sku) -> views_qty, cart_qty for the given dates (default all)."""
    cleaned = clean_click_keys(events_on(site_events, days))
    # Copies are dropped on fixed-width columns only, which Spark hashes instead of sorting.
    marked = cleaned.withColumn("is_cart", F.col("action_type").isin(*CART_ACTIONS)).drop("action_type")
    # Nearly every event id is new, so dropping copies holds all ids of a task. Events are dealt by id first:
    # a task then holds its share of them, not all that its part of a file packs.
    parts = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return click_counts(distinct_events(marked.repartition(parts, "event_id")))


def views_per_sku(site_events: DataFrame, day: dt.date) -> DataFrame:
    return click_features(site_events, [day]).select("sku", "views_qty")


def cart_adds_per_sku(site_events: DataFrame, day: dt.date) -> DataFrame:
    return (click_features(site_events, [day]).where(F.col("cart_qty").isNotNull())
            .select("sku", "cart_qty"))
