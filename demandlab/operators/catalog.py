"""Static per-SKU blocks: physical size and navigation-category peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.operators.universe import SIZE_COLUMNS


def item_size(items: DataFrame) -> DataFrame:
    """Size attributes of each SKU's item with the smallest item_id, as stored."""
    known = items.where(F.col("item_id").isNotNull())
    return (known.groupBy("sku")
            .agg(F.min_by(F.struct(*[F.col(c) for c in SIZE_COLUMNS]), F.col("item_id")).alias("s"))
            .select("sku", "s.*"))


def universe_skus(items: DataFrame) -> DataFrame:
    """Distinct SKUs of the universe, whether or not the catalogue knows them."""
    return items.select("sku").distinct()


def category_members(nav_categories: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (sku, category_id) memberships of universe SKUs."""
    return (nav_categories.select("sku", "category_id").distinct()
            .join(universe_skus(items), "sku", "left_semi"))


def category_universe_counts(nav_categories: DataFrame, items: DataFrame) -> DataFrame:
    """Universe SKUs per category; repeated memberships count once."""
    return (category_members(nav_categories, items)
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("peer_qty")))


def category_peers(nav_categories: DataFrame, items: DataFrame) -> DataFrame:
    """Each universe SKU's categories with the category's universe SKU count.

    The count per category is one row per category, so joining it back to the
    memberships multiplies nothing. Memberships are cut down to the universe's
    SKUs first, so a category has at most one row per SKU.
    """
    members = category_members(nav_categories, items)
    counts = members.groupBy("category_id").agg(F.count(F.lit(1)).alias("peer_qty"))
    return members.join(counts, "category_id", "inner").select("sku", "category_id", "peer_qty")


def category_peer_feature(nav_categories: DataFrame, items: DataFrame) -> DataFrame:
    """The largest peer count over a SKU's categories, for SKUs that the catalogue knows."""
    known = items.where(F.col("item_id").isNotNull()).select("sku").distinct()
    return (category_peers(nav_categories, items).join(known, "sku", "left_semi")
            .groupBy("sku").agg(F.max("peer_qty").alias("category_peer_qty")))
