"""Jobs that turn feature rows into segmented, balanced, imputed data sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.config import RunConfig
from demandlab.operators import dataset, stats
from demandlab.operators.day_summaries import SUMMARY_SCHEMA, day_summaries, medians_of_spans
from demandlab.operators.model import PREDICTORS
from demandlab.plans.common import (DEFAULT, HISTORY_OFFSETS, SPAN_OFFSETS, TRAINING_OFFSETS, input_version, materialized, store,
                                    yesterday)
from demandlab.plans.features import build_training_features, training_universe
from demandlab.sources.schemas import FEATURE_NAMES, FEATURE_SCHEMA
from demandlab.session import path_exists
from demandlab.sources.sinks import export_csv, read_csv, read_days, write_days


def label_segments(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    history = build_training_features(spark, data_dir, HISTORY_OFFSETS, cfg=cfg)
    return dataset.label_segments(history).select("snapshot_date", "sku", "sales", "segment")


def balanced_training_days(spark: SparkSession, data_dir: str, offsets=TRAINING_OFFSETS,
                           cfg: RunConfig = DEFAULT) -> DataFrame:
    history = materialized(build_training_features(spark, data_dir, offsets, cfg=cfg))
    return dataset.balanced_sample(history, cfg.seed, keep_whole=[yesterday(cfg)])


def balanced_sample(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return balanced_training_days(spark, data_dir, cfg=cfg).select(
        "snapshot_date", "sku", "sales", "sales_n", "sales_4n", "web_price")


def training_weights(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Balanced training rows with the number of population rows each stands for.

    These are the weights the demand model is fitted with: a day's drawn
    missing-label rows share that day's missing-label count, other rows weigh 1.
    The feature history is materialized because both the sample and the
    per-day counts read it.
    """
    history = materialized(build_training_features(spark, data_dir, TRAINING_OFFSETS, cfg=cfg))
    sample = dataset.balanced_sample(history, cfg.seed)
    return dataset.balance_weights(history, sample).select("snapshot_date", "sku", "sales", "sample_weight")


def approx_balanced_sample(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    history = materialized(build_training_features(spark, data_dir, TRAINING_OFFSETS, cfg=cfg))
    return (dataset.approx_balanced_sample(history, cfg.seed, keep_whole=[yesterday(cfg)])
            .select("snapshot_date", "sku", "sales"))


def label_fill(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return dataset.fill_label(build_training_features(spark, data_dir, cfg=cfg)).select("snapshot_date", "sku", "sales")


def column_medians(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    frame = materialized(build_training_features(spark, data_dir, cfg=cfg))
    return stats.exact_medians(frame, stats.numeric_columns(frame)).select("column_name", "median")


def approx_column_medians(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    frame = build_training_features(spark, data_dir, HISTORY_OFFSETS, cfg=cfg)
    return stats.approx_medians(frame, stats.numeric_columns(frame))


def column_modes(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    frame = training_universe(spark, data_dir, cfg=cfg)
    return stats.modes(frame, stats.text_columns(frame))


def rolling_predictor_medians(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Medians of every predictor over each week of the event span, from summaries stored for each day.

    Days that have a summary made from the same tables are not built again.
    """
    path = store(spark, data_dir, "day_summaries", f"n{cfg.n}-sale{cfg.sale_code}", input_version(spark, data_dir))
    wanted = cfg.snapshots(SPAN_OFFSETS)
    known = {r[0] for r in read_days(spark, path, SUMMARY_SCHEMA).select("snapshot_date").distinct().collect()} if path_exists(spark, path) else set()
    missing = [(cfg.run_date - day).days for day in wanted if day not in known]
    if missing:
        write_days(day_summaries(build_training_features(spark, data_dir, missing, cfg=cfg), PREDICTORS), path)
    weeks = {wanted[k]: wanted[k - 6:k + 1] for k in range(6, len(wanted))}
    return medians_of_spans(read_days(spark, path, SUMMARY_SCHEMA), weeks)


def imputed_features(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    filled, _ = dataset.impute(materialized(build_training_features(spark, data_dir, cfg=cfg)))
    return filled.select("snapshot_date", "sku", "sales", "sales_n", "sales_4n", "web_price", "weight",
                         "competitor_qty", "views_qty", "cart_qty")


def train_test_split(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    history = build_training_features(spark, data_dir, HISTORY_OFFSETS, cfg=cfg)
    return dataset.train_test_split(history, yesterday(cfg)).select("snapshot_date", "sku", "split")


def model_history(spark: SparkSession, data_dir: str, training_offsets=TRAINING_OFFSETS, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Features of the test day and the training days from one build.

    The build is checkpointed to the shared checkpoint folder, so balancing,
    fitting and exporting read it instead of recomputing the features.
    """
    if 1 in set(training_offsets):
        raise ValueError("offset 1 is the test day and cannot be a training day")
    return materialized(build_training_features(spark, data_dir, (1, *training_offsets), cfg=cfg))


def is_test_day(cfg: RunConfig = DEFAULT):
    return F.col("snapshot_date") == F.lit(yesterday(cfg)).cast("date")


def model_datasets(spark: SparkSession, data_dir: str, training_offsets=TRAINING_OFFSETS,
                   cfg: RunConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(train, test): balanced training days and the whole test day, unimputed."""
    history = model_history(spark, data_dir, training_offsets, cfg=cfg)
    return dataset.balanced_sample(history.where(~is_test_day(cfg)), cfg.seed), history.where(is_test_day(cfg))


def export_model_datasets(spark: SparkSession, data_dir: str, train: DataFrame, test: DataFrame, cfg: RunConfig = DEFAULT) -> dict:
    folder = store(spark, data_dir, "exports")
    return {"train": export_csv(train, folder, cfg.run_date, "train.csv"),
            "test": export_csv(test, folder, cfg.run_date, "test.csv")}


def model_datasets_build(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    train, test = model_datasets(spark, data_dir, cfg=cfg)
    export_model_datasets(spark, data_dir, train, test, cfg=cfg)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")))
            .select("split", *FEATURE_NAMES))


def train_test_csv_export(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    train, test = model_datasets(spark, data_dir, cfg=cfg)
    paths = export_model_datasets(spark, data_dir, train, test, cfg=cfg)
    return read_csv(spark, paths["test"], FEATURE_SCHEMA)
