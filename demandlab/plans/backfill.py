"""The whole daily job for several run dates, such as missed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.config import RunConfig
from demandlab.plans.common import DEFAULT, HISTORY_OFFSETS, materialized, yesterday
from demandlab.plans.features import build_scoring_features, build_training_features
from demandlab.plans.modelling import fit_and_save, prepare_model_data
from demandlab.plans.pricing import optimal_price_publish, price_elasticity_run

# The default run date and the two before it.
RUN_DATES = tuple(DEFAULT.snapshot(d) for d in (2, 1, 0))

_SCHEMA = "run_date date, test_rows long, train_rows long, priced_skus long, current_profit double, best_profit double"


def run_day(spark: SparkSession, data_dir: str, cfg: RunConfig, history: DataFrame, scoring: DataFrame) -> tuple:
    """Data sets, model, price curves and best prices of one run date, and its summary row.

    ``history`` and ``scoring`` hold the training and the pricing features of the run's days, and maybe of others.
    """
    data = prepare_model_data(spark, data_dir, export=True, cfg=cfg, history=history)
    test_rows, train_rows = data.test.count(), data.train.count()
    if not train_rows:
        return cfg.run_date, test_rows, 0, 0, None, None
    fit_and_save(spark, data_dir, data, cfg=cfg)
    listed = scoring.where(F.col("snapshot_date") == F.lit(yesterday(cfg)))
    now = (price_elasticity_run(spark, data_dir, cfg=cfg, scoring=listed).where("uplift_pct = 0")
           .agg(F.count(F.lit(1)).alias("skus"), F.sum("profit").alias("profit")).first())
    best = optimal_price_publish(spark, data_dir, cfg=cfg).agg(F.sum("profit")).first()[0]
    return cfg.run_date, test_rows, train_rows, now.skus, now.profit, best


def run_date_backfill(spark: SparkSession, data_dir: str, run_dates: tuple[dt.date, ...] = RUN_DATES,
                      cfg: RunConfig = DEFAULT) -> DataFrame:
    """Run every date as if alone and return one row for each.

    Models, curves and best prices are kept by run date: a date that is run
    again replaces its own results and no other's. A date without training
    rows gets no model and no prices.

    Features depend on their day alone, and the days of near run dates overlap.
    So every day is built once for all dates, in one pass over the logs.
    """
    runs = [cfg.with_(run_date=day) for day in sorted(set(run_dates))]
    if not runs:
        return spark.createDataFrame([], _SCHEMA)
    last = runs[-1]
    offsets = lambda own: {(last.run_date - run.snapshot(d)).days for run in runs for d in own}
    history = materialized(build_training_features(spark, data_dir, offsets(HISTORY_OFFSETS), cfg=last))
    scoring = materialized(build_scoring_features(spark, data_dir, offsets([1]), cfg=last))
    rows = [run_day(spark, data_dir, run, history, scoring) for run in runs]
    return spark.createDataFrame(rows, _SCHEMA)
