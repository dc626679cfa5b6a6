"""The product universes the features describe.

The training universe holds sellable catalogue items with a known brand and
type; the scoring universe holds the SKUs of a pricing list, whether or not
the catalogue knows them. Both are item-level frames: one row per
(sku, item_id), so facts recorded against internal item ids can be mapped to
public SKUs with an equi-join on ``item_id``.

Brand and type lookups are joined with plain equi-joins. Adaptive execution
broadcasts them when their measured size is under the broadcast threshold and
falls back to a shuffled join otherwise, so no side is broadcast unchecked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlab.functions.time import date_array

SIZE_COLUMNS = ["width", "height", "depth", "weight", "volume_liter"]
UNIVERSE_COLUMNS = ["sku", "item_id", "brand_name", "type_name"]


def sellable_products(products: DataFrame) -> DataFrame:
    """Items enabled for sale with free stock above zero."""
    return (products
            .where(F.col("enabled_for_sale") & (F.col("free_qty") > 0))
            .select("item_id", "sku", "brand_id", "type_id", "free_qty"))


def training_items(products: DataFrame, brands: DataFrame, product_types: DataFrame) -> DataFrame:
    """Sellable items with a SKU, a known brand and a known type, plus sizes."""
    items = (products
             .where(F.col("enabled_for_sale") & (F.col("free_qty") > 0) & F.col("sku").isNotNull())
             .select("item_id", "sku", "brand_id", "type_id", *SIZE_COLUMNS))
    return (items
            .join(brands.select("brand_id", "brand_name"), "brand_id", "inner")
            .join(product_types.select("type_id", "type_name"), "type_id", "inner")
            .select(*UNIVERSE_COLUMNS, *SIZE_COLUMNS))


def training_universe(products: DataFrame, brands: DataFrame, product_types: DataFrame) -> DataFrame:
    """One row per item of the training universe: sku, item_id and names."""
    return training_items(products, brands, product_types).select(*UNIVERSE_COLUMNS)


def scoring_items(price_targets: DataFrame, products: DataFrame, brands: DataFrame,
                  product_types: DataFrame) -> DataFrame:
    """Distinct listed SKUs left-joined to every catalogue item with that SKU.

    A listed SKU the catalogue does not know keeps one row with NULL item and
    names; unknown brands or types give NULL names.
    """
    skus = price_targets.select("sku").distinct()
    items = products.where(F.col("sku").isNotNull()).select(
        "item_id", "sku", "brand_id", "type_id", *SIZE_COLUMNS)
    return (skus
            .join(items, "sku", "left")
            .join(brands.select("brand_id", "brand_name"), "brand_id", "left")
            .join(product_types.select("type_id", "type_name"), "type_id", "left")
            .select(*UNIVERSE_COLUMNS, *SIZE_COLUMNS))


def scoring_universe(price_targets: DataFrame, products: DataFrame, brands: DataFrame,
                     product_types: DataFrame) -> DataFrame:
    return scoring_items(price_targets, products, brands, product_types).select(*UNIVERSE_COLUMNS)


def capped_universe(universe: DataFrame, n: int = 100) -> DataFrame:
    """Universe rows whose SKU is among the ``n`` smallest distinct SKUs.

    A quick-run option: the cut is by SKU order, so it is reproducible, and it
    keeps every item of a chosen SKU.
    """
    first_skus = universe.select("sku").distinct().orderBy("sku").limit(n)
    return universe.join(first_skus, "sku", "left_semi")


def universe_by_day(universe: DataFrame, days: list[dt.date]) -> DataFrame:
    """Pair every universe row with every snapshot day.

    The days are a short literal array, so the pairing is a narrow explode
    with no join or shuffle.
    """
    return (universe
            .withColumn("snapshot_date", F.explode(date_array(days)))
            .select("snapshot_date", *[c for c in universe.columns]))
