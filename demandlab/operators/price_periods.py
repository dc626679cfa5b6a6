"""A stored table of the periods for which each item's prices held.

New rows of the price log are merged into it, so no run reads the whole log
again. The table is partitioned by the month in which a period ends, with one
partition for periods that are still open. A new row changes only periods that
hold at its moment or later: the open ones and those that end in its month or
after it. A daily run therefore reads and replaces the open periods and the
newest months, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlab.functions.time import date_array, midnight
from demandlab.operators.prices import with_skus
from demandlab.session import path_exists
from demandlab.sources.schemas import PRICE_PERIODS
from demandlab.streaming.upsert import replace_partitions

OPEN = "open"
_PRICES = ["start_price", "web_price", "base_price"]


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    """item_id, valid_from, valid_to, the prices as decimals, and ends: the month of valid_to or 'open'."""
    return spark.read.schema(PRICE_PERIODS).parquet(path)


def _ending_from(first: dt.datetime):
    return (F.col("ends") == OPEN) | (F.col("ends") >= f"{first:%Y-%m}")


def merge_price_rows(rows: DataFrame, batch_id: int, path: str) -> None:
    """Add rows of ``operators.prices.price_rows`` to the stored periods.

    Of rows of one item and moment the preferred one stays, as in
    ``prices_in_effect``. Rows may come in any order and more than once.
    """
    spark = rows.sparkSession
    row = F.struct(*_PRICES)
    new = rows.groupBy("item_id", F.col("moment").alias("valid_from")).agg(F.max(row).alias("prices")).persist()
    first = new.agg(F.min("valid_from")).first()[0]
    if first is None:
        return

    def merged() -> DataFrame:
        known = new
        if path_exists(spark, path):
            stored = read_periods(spark, path).where(_ending_from(first))
            known = new.unionByName(stored.select("item_id", "valid_from", row.alias("prices")))
        later = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("valid_from"))
        return (known.groupBy("item_id", "valid_from").agg(F.max("prices").alias("prices"))
                .withColumn("valid_to", later).select("item_id", "valid_from", "valid_to", "prices.*")
                .withColumn("ends", F.coalesce(F.date_format("valid_to", "yyyy-MM"), F.lit(OPEN))))

    replace_partitions(spark, merged, batch_id, path, "ends", PRICE_PERIODS)
    new.unpersist()


def prices_at(periods: DataFrame, days: list[dt.date], items: DataFrame | None = None) -> DataFrame:
    """(snapshot_date, item_id) -> the prices that hold at that midnight, with the columns of ``prices_in_effect``.

    With ``items`` only theirs, each with its ``sku``.
    """
    first, last = min(days), max(days)
    held = periods.where(_ending_from(first) & (F.col("valid_from") <= midnight(last))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > midnight(first))))
    at = lambda day: day.cast("timestamp_ntz")
    covered = F.filter(date_array(days), lambda d: (at(d) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at(d) < F.col("valid_to"))))
    return (with_skus(held, items).withColumn("snapshot_date", F.explode(covered))
            .select("snapshot_date", "item_id", *([] if items is None else ["sku"]), F.col("valid_from").alias("moment"), *_PRICES))
