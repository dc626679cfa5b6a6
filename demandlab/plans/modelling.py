"""Jobs that fit, store, evaluate and apply the demand model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.config import RunConfig
from demandlab.operators import dataset, model as dm
from demandlab.plans.common import DEFAULT, HISTORY_OFFSETS, input_version, materialized, run_name, store
from demandlab.plans.datasets import export_model_datasets, is_test_day, model_history
from demandlab.plans.features import build_scoring_features, build_training_features
from demandlab.session import is_complete
from demandlab.sources.sinks import ResultSink, read_days, write_days


# Not "weight": that name is the item weight predictor.
WEIGHT = "sample_weight"


@dataclass
class ModelData:
    """past: all rows of the training days. train: those drawn to balance them. test: the test day. All unimputed."""

    past: DataFrame
    train: DataFrame
    test: DataFrame


@dataclass
class TrainedModel:
    """Without training rows there is no model and no path."""

    model: PipelineModel | None
    fill: dict
    train: DataFrame
    test: DataFrame
    path: str | None


def model_path(spark: SparkSession, data_dir: str, kind: str = "forest", cfg: RunConfig = DEFAULT) -> str:
    return store(spark, data_dir, "models", run_name(cfg), input_version(spark, data_dir), f"demand_{kind}")


def prepare_model_data(spark: SparkSession, data_dir: str, export: bool = False, cfg: RunConfig = DEFAULT,
                       history: DataFrame | None = None) -> ModelData:
    """Build a run's data sets, and export them if wanted.

    They are checkpointed to the shared checkpoint folder, so fitting (which
    reads its input several times) does not recompute the feature plan.
    ``history`` holds the features of the run's days if they are stored
    already; it may have other days too.
    """
    if history is None:
        history = model_history(spark, data_dir, cfg=cfg)
    else:
        history = history.where(F.col("snapshot_date").isin(cfg.snapshots(HISTORY_OFFSETS)))
    past, test = history.where(~is_test_day(cfg)), history.where(is_test_day(cfg))
    train = materialized(dataset.balanced_sample(past, cfg.seed))
    if export:
        export_model_datasets(spark, data_dir, train, test, cfg=cfg)
    return ModelData(past, train, test)


def fit_and_save(spark: SparkSession, data_dir: str, data: ModelData, kind: str = "forest", cfg: RunConfig = DEFAULT) -> TrainedModel:
    """Fit the model on the imputed training days and save it under the run date.

    Training rows are the balanced days; each drawn missing-label row is
    weighted by the number of rows it stands for, so the model predicts for
    the unbalanced population it will score. Without training rows nothing is
    fitted or saved.
    """
    rows = data.train.count()
    if not rows:
        return TrainedModel(None, {}, data.train, data.test, None)
    weighted = dataset.balance_weights(data.past, data.train, WEIGHT)
    fill = dataset.fill_values(dataset.fill_label(data.train))
    if kind == "forest":
        estimator = dm.forest(cfg.seed, weight_col=WEIGHT)
    else:
        estimator = dm.boosted_absolute(cfg.seed, weight_col=WEIGHT)
    partitions = max(cfg.fit_partitions, -(-rows // cfg.fit_rows))
    fitted = dm.fit_demand_model(weighted, fill, estimator, partitions=partitions)
    path = dm.save_model(fitted, model_path(spark, data_dir, kind, cfg=cfg))
    return TrainedModel(fitted, fill, data.train, data.test, path)


def train_demand_model(spark: SparkSession, data_dir: str, kind: str = "forest",
                       export: bool = False, cfg: RunConfig = DEFAULT) -> TrainedModel:
    """Build a run's data sets, fit the model on them and save it."""
    return fit_and_save(spark, data_dir, prepare_model_data(spark, data_dir, export, cfg), kind, cfg)


def result_sink(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> ResultSink:
    """The result tables of a run, made from the tables as they are now."""
    return ResultSink(store(spark, data_dir, "results", run_name(cfg), input_version(spark, data_dir)))


def saved_or_trained_model(spark: SparkSession, data_dir: str, kind: str = "forest", cfg: RunConfig = DEFAULT) -> PipelineModel:
    """The model saved under the run date, fitting and saving it first if absent."""
    path = model_path(spark, data_dir, kind, cfg=cfg)
    if is_complete(spark, path):
        return dm.load_model(path)
    trained = train_demand_model(spark, data_dir, kind, cfg=cfg)
    if trained.model is None:
        raise ValueError(f"the week before {cfg.run_date} has no training rows to fit a model on")
    return dm.load_model(trained.path)


def _test_predictions(trained: TrainedModel, model: PipelineModel | None = None) -> DataFrame:
    """The test day's rows with label and prediction; none without a model."""
    if trained.model is None:
        return dm.with_label(trained.test).select("snapshot_date", "sku", dm.LABEL_COLUMN, F.lit(0.0).alias("prediction")).limit(0)
    return dm.predict(model or trained.model, dm.with_label(trained.test))


def model_input_frame(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    filled, _ = dataset.impute(materialized(build_training_features(spark, data_dir, cfg=cfg)))
    framed = dm.with_label(filled)
    present = framed.agg(*[F.count(c).alias(c) for c in dm.PREDICTORS]).first()
    count = sum(1 for c in dm.PREDICTORS if present[c] > 0)
    return framed.select("snapshot_date", "sku", "label", F.lit(count).cast("int").alias("predictor_count"))


def forest_training(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _test_predictions(train_demand_model(spark, data_dir, "forest", cfg=cfg))


def gbt_absolute_training(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _test_predictions(train_demand_model(spark, data_dir, "gbt", cfg=cfg))


def demand_model_train_evaluate(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    trained = train_demand_model(spark, data_dir, "forest", export=True, cfg=cfg)
    return dm.segment_mae(_test_predictions(trained))


def model_error_baselines(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Test-day MAE of the saved forest next to the training-median and last-window baselines."""
    trained = train_demand_model(spark, data_dir, "forest", cfg=cfg)
    if trained.model is None:
        return spark.createDataFrame([], "method string, n long, mae double")
    return dm.error_baselines(trained.model, trained.train, trained.test)


ERROR_HISTORY_SCHEMA = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("run_date", T.DateType()),
])


def model_error_history(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Model and baseline test errors of every run, kept by run date.

    The table is partitioned by run date and each run replaces only its own
    partition, so re-running a day never duplicates its rows and earlier runs
    stay as they were; reading it back shows how the model drifts against the
    two baselines over time.
    """
    errors = model_error_baselines(spark, data_dir, cfg=cfg).withColumn(
        "run_date", F.lit(cfg.run_date).cast("date"))
    path = store(spark, data_dir, "results", "model_error_history")
    write_days(errors, path, "run_date")
    return read_days(spark, path, ERROR_HISTORY_SCHEMA).select("run_date", "method", "n", "mae")


def model_save_reload(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    trained = train_demand_model(spark, data_dir, "forest", cfg=cfg)
    loaded = trained.model and dm.load_model(trained.path)
    before = _test_predictions(trained).select("snapshot_date", "sku",
                                               F.col("prediction").alias("prediction_saved"))
    after = _test_predictions(trained, loaded).select("snapshot_date", "sku",
                                                      F.col("prediction").alias("prediction_loaded"))
    return before.join(after, ["snapshot_date", "sku"], "inner")


def batch_predictions(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Yesterday's pricing list scored with the saved model."""
    scoring = build_scoring_features(spark, data_dir, cfg=cfg)
    return dm.predict(saved_or_trained_model(spark, data_dir, cfg=cfg), scoring).select("snapshot_date", "sku", "prediction")


def segment_mae(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Segment MAE of the naive last-window forecast on yesterday's rows."""
    scored = dm.naive_forecast(dm.with_label(build_training_features(spark, data_dir, cfg=cfg)))
    return dm.segment_mae(scored)


def sku_mae(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per-SKU MAE of the naive last-window forecast over eight days."""
    scored = dm.naive_forecast(dm.with_label(build_training_features(spark, data_dir, HISTORY_OFFSETS, cfg=cfg)))
    return dm.sku_mae(scored)


def sku_error_publish(spark: SparkSession, data_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each SKU's error of the saved model on yesterday's rows, published as the error table."""
    test = dm.with_label(build_training_features(spark, data_dir, cfg=cfg))
    errors = dm.sku_mae(dm.predict(saved_or_trained_model(spark, data_dir, cfg=cfg), test))
    sink = result_sink(spark, data_dir, cfg)
    sink.save(errors, "error")
    return sink.load(spark, "error")
