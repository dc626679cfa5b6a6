"""Incremental upkeep of the stored, day-partitioned feature history.

A refresh rebuilds a set of snapshot days in one plan and replaces exactly
their partitions (dynamic partition overwrite), so a day never holds rows of
two runs and other days are untouched. After the data commit, the build log
records each rebuilt day with the build time and the newest load it had read; a stop before that point
only means the next run rebuilds the same days again, with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.config import RunConfig
from demandlab.operators.assembly import feature_table
from demandlab.operators.ingest import late_sale_days
from demandlab.session import path_exists
from demandlab.sources.schemas import FEATURE_SCHEMA
from demandlab.sources.sinks import read_days, write_days
from demandlab.sources.tables import Inputs

BUILD_LOG_SCHEMA = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("built_at", T.TimestampNTZType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("loaded_through", T.TimestampNTZType()),
])


def read_build_log(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema(BUILD_LOG_SCHEMA).parquet(path) if path_exists(spark, path) else None


def days_to_refresh(spark: SparkSession, tables: Inputs, cfg: RunConfig, log_path: str,
                    span: tuple[dt.date, dt.date]) -> list[dt.date]:
    """Yesterday, the days of runs missed since the last one, and days that gained sale events after their build.

    Every run rebuilds all days that are stale by then, so only rows loaded
    since the newest load of an earlier run can make further ones stale.
    """
    log = read_build_log(spark, log_path)
    since = None if log is None else log.agg(F.max("loaded_through")).first()[0]
    read = None if log is None else log.select("snapshot_date", F.col("loaded_through").alias("built_at"))
    late = late_sale_days(tables.order_events(), cfg.sale_code, cfg.n, span[0], min(span[1], cfg.snapshot(2)), read, since=since)
    days = {r["snapshot_date"] for r in late.select("snapshot_date").collect()}
    days.add(cfg.snapshot(1))
    last = log.where(F.col("run_date") < F.lit(cfg.run_date)).agg(F.max("run_date")).first()[0] if log is not None else None
    if last:
        days |= {last + dt.timedelta(days=k) for k in range((cfg.run_date - last).days)}
    return sorted(days)


def refresh(spark: SparkSession, tables: Inputs, items: DataFrame, cfg: RunConfig,
            history_path: str, log_path: str, days: list[dt.date],
            build_time: dt.datetime | None = None, loaded_through: dt.datetime | None = None,
            stored_sums: DataFrame | None = None, price_periods: DataFrame | None = None) -> DataFrame:
    """Rebuild ``days`` into the history, log them, and return the stored history.

    With stored sums, the newest load time that they hold, and price periods,
    neither the order log nor the price log is read.
    """
    # Taken before the build: what is loaded while it runs counts as late.
    built_at = build_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    loaded_through = loaded_through or tables.order_events().agg(F.max("loaded_at")).first()[0]
    frame = feature_table(tables, items, days, cfg, stored_sums=stored_sums, price_periods=price_periods)
    write_days(frame, history_path)
    log = spark.createDataFrame([(d, built_at, cfg.run_date, loaded_through) for d in days], BUILD_LOG_SCHEMA)
    log.write.mode("append").parquet(log_path)
    return read_days(spark, history_path, FEATURE_SCHEMA).select(*[f.name for f in FEATURE_SCHEMA.fields])


def stored_days(history: DataFrame) -> DataFrame:
    return history.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))
