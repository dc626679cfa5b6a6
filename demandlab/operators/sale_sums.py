"""Stored partial sums of sales per item and date.

All label and trailing windows are sums of these. A date's sums are made again
only when sale events of that date have been loaded since the last update, so a
late event costs one date and not a pass over the order log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.operators.sales import partial_sums, sale_events
from demandlab.session import path_exists
from demandlab.sources.sinks import read_days, write_days

SUMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("at_midnight", T.BooleanType()),
    T.StructField("qty", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("event_date", T.DateType()),
])


def on_dates(column: Column, days: list[dt.date]) -> Column:
    """Whether a timestamp lies on one of ``days``, as ranges that a Parquet scan can skip row groups by."""
    days, ranges = sorted(set(days)), []
    for day in days:
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] = day + dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    time = lambda day: F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    found = F.lit(False)
    for first, end in ranges:
        found = found | ((column >= time(first)) & (column < time(end)))
    return found


@dataclass(frozen=True)
class Update:
    """days: dates whose sums were made again; loaded_through: the newest load time read so far; span: first and last
    event date of the whole log."""

    days: list[dt.date]
    loaded_through: dt.datetime | None
    span: tuple[dt.date, dt.date] | None


def update_sale_sums(spark: SparkSession, order_events: DataFrame, sale_code: int, path: str) -> Update:
    """Bring the sums below ``path`` up to date with the order log.

    Rows loaded at or after the newest load time of the last update count as
    new, so rows that share it are not missed. A stop before the end means that
    the next update makes the same dates again.
    """
    log, new, through, span = f"{path}/updates", order_events, None, []
    if path_exists(spark, log):
        through, *span = spark.read.parquet(log).agg(F.max("loaded_through"), F.min("first_day"), F.max("last_day")).first()
        new = new.where(F.col("loaded_at") >= F.lit(through).cast("timestamp_ntz"))
    found = new.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.max("loaded_at").alias("newest"), F.max(F.col("action_type_id") == F.lit(sale_code)).alias("sold")).collect()
    if not found:
        return Update([], through, tuple(span) or None)
    days = sorted(r.day for r in found if r.sold)
    if days:
        dated = sale_events(order_events, sale_code).where(on_dates(F.col("event_ts"), days))
        write_days(partial_sums(dated), f"{path}/sums", "event_date")
    through = max(r.newest for r in found)
    span = [*span, *(r.day for r in found)]
    spark.createDataFrame([(through, min(span), max(span))], "loaded_through timestamp_ntz, first_day date, last_day date") \
        .write.mode("append").parquet(log)
    return Update(days, through, (min(span), max(span)))


def read_sale_sums(spark: SparkSession, path: str) -> DataFrame:
    return read_days(spark, f"{path}/sums", SUMS_SCHEMA)
