"""Jobs that watch over inputs, features, prices and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.config import RunConfig
from demandlab.operators import model as dm
from demandlab.operators import monitoring, repricing
from demandlab.plans.common import DEFAULT, SPAN_OFFSETS, TRAINING_OFFSETS, inputs, materialized, store, training_items
from demandlab.plans.features import build_scoring_features, build_training_features
from demandlab.plans.modelling import saved_or_trained_model


def input_reference_audit(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Input rows that joins lose for want of a match; the unmatched keys are stored under ``unmatched_keys``."""
    keys = materialized(monitoring.reference_keys(inputs(spark, data_dir)))
    unmatched = keys.where("key is not null and not matched").select("source", "key", "n")
    unmatched.write.mode("overwrite").parquet(store(spark, data_dir, "unmatched_keys"))
    return monitoring.reference_audit(keys)


def predictor_drift(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each predictor on the training days against the pricing list."""
    return monitoring.predictor_drift(build_training_features(spark, data_dir, TRAINING_OFFSETS, cfg=cfg),
                                      build_scoring_features(spark, data_dir, cfg=cfg))


def predictor_importance(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """How much worse the saved model gets on yesterday's rows without the order of one predictor's values."""
    model = saved_or_trained_model(spark, data_dir, cfg=cfg)
    return monitoring.predictor_importance(model, build_training_features(spark, data_dir, cfg=cfg), dm.model_predictors(model), cfg.seed)


def observed_price_elasticity(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """How demand moved with price per product type over the event span, to hold against the model's curves."""
    t = inputs(spark, data_dir)
    return monitoring.observed_elasticity(t.order_events(), t.price_changes(), training_items(t), t.products(),
                                          cfg.snapshots(SPAN_OFFSETS), cfg.n, cfg.sale_code)


def rival_price_index(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each competitor's price level against ours on every day of the event span."""
    t = inputs(spark, data_dir)
    return monitoring.rival_price_index(t.competitor_quotes(), t.price_changes(), training_items(t), cfg.snapshots(SPAN_OFFSETS))


def price_change_effect(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Whether each repricing of the event span paid, next to SKUs of its type whose price stayed put."""
    t = inputs(spark, data_dir)
    return repricing.price_change_effect(t.order_events(), t.price_changes(), training_items(t), t.products(),
                                         cfg.snapshots(SPAN_OFFSETS), cfg.n, cfg.sale_code)
