"""Loading the order log into a clean event table, and finding stale days.

The clean table holds one row per event id, partitioned by event date.
Loading merges by event id: a batch's rows are anti-joined with the stored
ids of the dates the batch touches (no other date is read) and only new events are appended, so reloading
the same input, or a superset of it, never stores an event twice. Rows with
a NULL quantity go to a quarantine table with a reason instead.

Features of a built day go stale when sale events inside its windows are
loaded after the day was built. ``late_sale_days`` finds those days from the
order log's load times and a per-day build time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.functions.time import at_midnight
from demandlab.operators.sales import distinct_events
from demandlab.session import path_exists

CLEAN_COLUMNS = ["event_id", "item_id", "event_ts", "event_date", "action_type_id", "qty", "loaded_at"]


def split_order_events(order_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): distinct events with a quantity, and rows without one."""
    dated = order_events.withColumn("event_date", F.to_date("event_ts"))
    clean = distinct_events(dated.where(F.col("qty").isNotNull())).select(*CLEAN_COLUMNS)
    rejected = (distinct_events(dated.where(F.col("qty").isNull()))
                .select(*CLEAN_COLUMNS, F.lit("null_qty").alias("reason")))
    return clean, rejected


def merge_by_event_id(spark: SparkSession, batch: DataFrame, path: str,
                      partition_column: str = "event_date") -> None:
    """Append the batch's events whose id is not stored yet.

    Only the stored dates that the batch has events of are read.
    """
    new = batch
    if path_exists(spark, path):
        days = [row[0] for row in batch.select(partition_column).distinct().collect()]
        seen = spark.read.parquet(path).where(F.col(partition_column).isin(days)).select(partition_column, "event_id")
        new = batch.join(seen, [partition_column, "event_id"], "left_anti")
    new.write.mode("append").partitionBy(partition_column).parquet(path)


def ingest_order_events(spark: SparkSession, order_events: DataFrame, clean_path: str,
                        quarantine_path: str) -> None:
    clean, rejected = split_order_events(order_events)
    merge_by_event_id(spark, clean, clean_path)
    merge_by_event_id(spark, rejected, quarantine_path)


def late_sale_days(order_events: DataFrame, sale_code: int, n: int, first_day: dt.date,
                   last_day: dt.date, build_times: DataFrame | None = None,
                   default_build_hour: int = 6, since: dt.datetime | None = None) -> DataFrame:
    """Snapshot days with sale events loaded after the day was built.

    A sale row is late for day D when it lies in one of D's closed windows
    (label or trailing window 4) and its load time is after D's build time:
    the recorded ``built_at`` of D in ``build_times`` (snapshot_date,
    built_at), else D+1 at ``default_build_hour``:00. With ``since``, only rows
    loaded after it are looked at.

    Rows are held against the build times (one row per day) where they are
    read, so only late ones are shuffled to remove repeated copies.
    """
    sales = order_events.where(F.col("action_type_id") == F.lit(sale_code)).select("event_id", "event_ts", "loaded_at")
    if since is not None:
        sales = sales.where(F.col("loaded_at") > F.lit(since).cast("timestamp_ntz"))
    ts = F.col("event_ts")
    on_midnight = at_midnight(ts)
    last = 4 * n + 1
    offsets = F.when(on_midnight, F.sequence(F.lit(-1), F.lit(last))).otherwise(
        F.array(F.lit(0), *[F.lit(k) for k in range(2, last + 1)]))
    fanned = (sales.withColumn("offset", F.explode(offsets))
              .withColumn("snapshot_date", F.date_add(F.to_date(ts), F.col("offset")))
              .where(F.col("snapshot_date").between(F.lit(first_day).cast("date"),
                                                    F.lit(last_day).cast("date"))))
    build = F.timestamp_add("HOUR", F.lit(24 + default_build_hour),
                            F.col("snapshot_date").cast("timestamp_ntz"))
    if build_times is not None:
        latest = build_times.groupBy("snapshot_date").agg(F.max("built_at").alias("built_at"))
        fanned = fanned.join(F.broadcast(latest), "snapshot_date", "left")
        build = F.coalesce(F.col("built_at").cast("timestamp_ntz"), build)
    return (fanned.where(F.col("loaded_at") > build).dropDuplicates(["event_id", "snapshot_date"])
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("late_events"), F.max("loaded_at").alias("latest_load")))


def event_date_span(order_events: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last calendar date of the order log (one small aggregate)."""
    row = order_events.agg(F.min(F.to_date("event_ts")).alias("lo"),
                           F.max(F.to_date("event_ts")).alias("hi")).first()
    return row["lo"], row["hi"]
