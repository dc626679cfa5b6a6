"""Jobs that run the streaming aggregates over a table folder to completion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from demandlab.config import RunConfig
from demandlab.plans.common import DEFAULT, inputs, store
from demandlab.session import content_version, is_file
from demandlab.sources.schemas import UNDERCUT_ALERTS
from demandlab.sources.tables import stream_source
from demandlab.streaming import facts


def stored_stream(spark: SparkSession, data_dir: str, name: str, source: str) -> tuple[str, str]:
    """Table and checkpoint of a stream, kept from session to session.

    A folder gains files, and the stream goes on. A table that is one file can
    only be replaced, and then the stream starts anew.
    """
    path = f"{data_dir.rstrip('/')}/{source}.parquet"
    version = content_version(spark, path) if is_file(spark, path) else "folder"
    return tuple(store(spark, data_dir, "streams", name, version, part) for part in ("table", "checkpoint"))


def _source(data_dir: str, table: str) -> str:
    return stream_source(data_dir, table)


def sales_label_stream(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    result, checkpoint = stored_stream(spark, data_dir, f"sales_label_{cfg.sale_code}", "order_events")
    facts.run_to_end(facts.sales_label_stream(spark, _source(data_dir, "order_events"), result, checkpoint,
                                              cfg.sale_code))
    return spark.read.parquet(result).select("item_id", "event_date", "units", "events")


def price_log_stream_latest(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    result, checkpoint = stored_stream(spark, data_dir, f"price_latest_{cfg.run_date}", "price_changes")
    as_of = dt.datetime.combine(cfg.run_date, dt.time())
    facts.run_to_end(facts.price_log_stream_latest(spark, _source(data_dir, "price_changes"), result,
                                                   checkpoint, as_of))
    return spark.read.parquet(result).select("item_id", "moment", "start_price", "base_price", "web_price")


def competitor_quotes_stream_daily(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    result, checkpoint = stored_stream(spark, data_dir, "competitor_daily", "competitor_quotes")
    facts.run_to_end(facts.competitor_quotes_stream_daily(spark, _source(data_dir, "competitor_quotes"),
                                                          result, checkpoint))
    return spark.read.parquet(result).select("item_id", "quote_date", "competitor_qty", "min_price",
                                             "avg_price", "max_price")


def undercut_alerts_stream(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every rival quote below the price we asked at its moment; a changed price log judges all quotes anew."""
    log = content_version(spark, f"{data_dir.rstrip('/')}/price_changes.parquet")
    result, checkpoint = stored_stream(spark, data_dir, f"undercut_alerts_{log}", "competitor_quotes")
    facts.run_to_end(facts.undercut_alerts_stream(spark, _source(data_dir, "competitor_quotes"), inputs(spark, data_dir).price_changes(),
                                                  result, checkpoint))
    return spark.read.schema(UNDERCUT_ALERTS).parquet(result).drop("quote_date")


def click_features_stream(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    result, checkpoint = stored_stream(spark, data_dir, "click_features", "site_events")
    facts.run_to_end(facts.click_features_stream(spark, _source(data_dir, "site_events"), result, checkpoint))
    return spark.read.parquet(result).select("event_date", "sku", "views_qty", "cart_qty")
