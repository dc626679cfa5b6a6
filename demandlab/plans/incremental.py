"""Jobs that keep stored tables current: event ingest and the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.config import RunConfig
from demandlab.operators import ingest, price_periods, refresh, sale_sums
from demandlab.plans.common import DEFAULT, inputs, store, training_items
from demandlab.plans.streams import stored_stream
from demandlab.sources.tables import stream_source
from demandlab.streaming.facts import price_periods_stream, run_to_end


def order_events_ingest(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Load the order log into the clean event table (merge by event id)."""
    clean = store(spark, data_dir, "order_events_clean")
    quarantine = store(spark, data_dir, "order_events_rejected")
    ingest.ingest_order_events(spark, inputs(spark, data_dir).order_events(), clean, quarantine)
    return spark.read.parquet(clean).select(*ingest.CLEAN_COLUMNS)


def late_event_recompute_days(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    events = inputs(spark, data_dir).order_events()
    first, last = ingest.event_date_span(events)
    return ingest.late_sale_days(events, cfg.sale_code, cfg.n, first, last)


def _price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price periods, after new rows of the price log have been merged into them."""
    table, checkpoint = stored_stream(spark, data_dir, "price_periods", "price_changes")
    run_to_end(price_periods_stream(spark, stream_source(data_dir, "price_changes"), table, checkpoint))
    return price_periods.read_periods(spark, table)


def price_validity_history(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The period for which each price of each item held, scheduled ones included."""
    prices = [F.col(c).cast("double").alias(c) for c in ("start_price", "base_price", "web_price")]
    return _price_periods(spark, data_dir).select("item_id", "valid_from", "valid_to", *prices)


def refreshed_history_paths(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> tuple[str, str]:
    """The stored history and its build log; other windows or another sale code have their own."""
    return tuple(store(spark, data_dir, "refreshed_history", f"n{cfg.n}-sale{cfg.sale_code}", part) for part in ("rows", "builds"))


def daily_feature_refresh(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Rebuild yesterday and every stale day into the stored feature history.

    Sales come from stored sums per date and prices from stored periods. Both
    are first brought up to date with what the logs have gained.
    """
    tables = inputs(spark, data_dir)
    history, log = refreshed_history_paths(spark, data_dir, cfg)
    sums = store(spark, data_dir, "sale_sums", str(cfg.sale_code))
    update = sale_sums.update_sale_sums(spark, tables.order_events(), cfg.sale_code, sums)
    days = refresh.days_to_refresh(spark, tables, cfg, log, update.span)
    return refresh.refresh(spark, tables, training_items(tables), cfg, history, log, days, loaded_through=update.loaded_through,
                           stored_sums=sale_sums.read_sale_sums(spark, sums), price_periods=_price_periods(spark, data_dir))
