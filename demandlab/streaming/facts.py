"""Streaming aggregates of the order log, price log, quotes and clickstream.

The streamed logic is the batch operator itself applied to a streaming
frame, so a stream's final table equals the batch result over the same rows,
whatever the arrival order. Late rows simply update the key they belong to;
no watermark drops them. Event-id deduplication keeps its seen ids in the
state store (use the RocksDB provider for large state).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandlab.operators.clicks import click_features
from demandlab.operators.competitors import daily_quote_stats
from demandlab.operators.price_periods import merge_price_rows
from demandlab.operators.prices import price_rows
from demandlab.operators.repricing import undercut_quotes
from demandlab.operators.sales import daily_item_sales
from demandlab.session import path_exists
from demandlab.sources import schemas
from demandlab.streaming.upsert import replace_partitions, upsert_partitions

# Parts of a table without dates; a micro-batch rewrites those that its items are in.
ITEM_BUCKETS = 64


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(aggregate: DataFrame, checkpoint: str, sink, available_now: bool = True) -> StreamingQuery:
    writer = (aggregate.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def sales_label_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                       sale_code: int, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Units sold per (item_id, event_date), kept current as order events arrive."""
    aggregate = daily_item_sales(read_stream(spark, source, "order_events", max_files), sale_code)
    return _start(aggregate, checkpoint,
                  lambda b, k: upsert_partitions(b, k, result, ["item_id", "event_date"], "event_date"),
                  available_now)


def price_log_stream_latest(spark: SparkSession, source: str, result: str, checkpoint: str,
                            as_of: dt.datetime, available_now: bool = True,
                            max_files: int | None = None) -> StreamingQuery:
    """Per item, the price row in effect at ``as_of``; newer rows win, later moments are ignored."""
    rows = price_rows(read_stream(spark, source, "price_changes", max_files)).where(
        F.col("moment") <= F.lit(as_of).cast("timestamp_ntz"))
    aggregate = rows.groupBy("item_id").agg(
        F.max(F.struct("moment", "start_price", "web_price", "base_price")).alias("best"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("item_id", "best.moment",
                            *[F.col("best." + c).cast("double").alias(c)
                              for c in ("start_price", "base_price", "web_price")],
                            F.pmod(F.xxhash64("item_id"), F.lit(ITEM_BUCKETS)).alias("bucket"))
        upsert_partitions(flat, batch_id, result, ["item_id"], "bucket")

    return _start(aggregate, checkpoint, sink, available_now)


def price_periods_stream(spark: SparkSession, source: str, result: str, checkpoint: str, available_now: bool = True,
                         max_files: int | None = None) -> StreamingQuery:
    """The stored table of price periods, kept current as rows of the price log arrive; no state is held."""
    rows = price_rows(read_stream(spark, source, "price_changes", max_files))
    return _start(rows, checkpoint, lambda b, k: merge_price_rows(b, k, result), available_now)


def competitor_quotes_stream_daily(spark: SparkSession, source: str, result: str, checkpoint: str,
                                   available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Quote count and min/mean/max price per (item_id, quote_date)."""
    aggregate = daily_quote_stats(read_stream(spark, source, "competitor_quotes", max_files))
    return _start(aggregate, checkpoint,
                  lambda b, k: upsert_partitions(b, k, result, ["item_id", "quote_date"], "quote_date"),
                  available_now)


def undercut_alerts_stream(spark: SparkSession, source: str, price_changes: DataFrame, result: str, checkpoint: str,
                           available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Rival quotes below our price of their moment, each once, at the lowest price that came in for it.

    A quote is judged as it arrives, by the price log of its own time, so late
    quotes need no state and a repeated one changes nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        found = undercut_quotes(batch, price_changes).withColumn("quote_date", F.to_date("price_ts")).persist()

        def merged() -> DataFrame:
            alerts = found
            if path_exists(spark, result):
                touched = [row[0] for row in found.select("quote_date").distinct().collect()]
                stored = spark.read.schema(schemas.UNDERCUT_ALERTS).parquet(result)
                alerts = found.unionByName(stored.where(F.col("quote_date").isin(touched)))
            lowest = F.min(F.struct("rival_price", "our_price", "undercut_pct")).alias("lowest")
            return (alerts.groupBy("item_id", "competitor_id", "price_ts", "quote_date").agg(lowest)
                    .select("item_id", "competitor_id", "price_ts", "lowest.*", "quote_date"))

        replace_partitions(spark, merged, batch_id, result, "quote_date", schemas.UNDERCUT_ALERTS)
        found.unpersist()

    return _start(read_stream(spark, source, "competitor_quotes", max_files), checkpoint, sink, available_now)


def click_features_stream(spark: SparkSession, source: str, result: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Views and cart additions per (event_date, sku) of cleaned keys."""
    aggregate = click_features(read_stream(spark, source, "site_events", max_files))
    return _start(aggregate, checkpoint,
                  lambda b, k: upsert_partitions(b, k, result, ["event_date", "sku"], "event_date"),
                  available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
