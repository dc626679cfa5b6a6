"""The demand model: an MLlib pipeline from feature rows to predicted units.

The pipeline's first stage fills NULL predictors with the training set's
fill values, held as literals in a ``SQLTransformer`` statement, so the
values are saved and loaded with the model and scoring data is filled exactly
like training data. The next stages assemble the predictor vector and run a
tree ensemble: a random forest or gradient-boosted trees with absolute-error
loss.

Daily unit sales are mostly zero with a long right tail, and a variance split
chases the tail. By default the trees therefore split on log(1 + units)
(negative corrections read as 0). A forest then predicts by the medians in its
leaves, which makes it a fit for absolute error; for boosted trees a last stage
maps the output back with exp(x) - 1, floored at 0.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import stats
from demandlab.operators.leaf_medians import LEAVES_COLUMN, fit_leaf_medians
from demandlab.session import mark_complete

# Predictors in the order the model sees them. sku, snapshot_date, base_price
# (the unit cost) and the label itself are never predictors.
PREDICTORS = [
    "sales_n", "sales_2n", "sales_3n", "sales_4n", "web_price", "start_price",
    "width", "height", "depth", "weight", "volume_liter", "day_of_week",
    "competitor_qty", "min_competitor_price", "avg_competitor_price", "max_competitor_price",
    "category_peer_qty", "views_qty", "cart_qty",
]

LABEL_COLUMN = "label"
LOG_LABEL_COLUMN = "log_label"
LOG_PREDICTION_COLUMN = "log_prediction"
FEATURES_COLUMN = "features"
FILLED_PREFIX = "filled_"


def with_label(frame: DataFrame, label: str = "sales") -> DataFrame:
    """Label as double with a missing value read as zero units."""
    return frame.withColumn(LABEL_COLUMN, F.coalesce(F.col(label).cast("double"), F.lit(0.0)))


def usable_predictors(fill: dict, predictors=PREDICTORS) -> list[str]:
    """Predictors that have a fill value, i.e. are not NULL throughout training."""
    return [p for p in predictors if fill.get(p) is not None and not _is_nan(fill[p])]


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def fill_stage(fill: dict, predictors: list[str]) -> SQLTransformer:
    """Stage adding ``filled_<p>`` = coalesce(p, training fill value) for each predictor."""
    parts = [f"COALESCE(CAST({p} AS DOUBLE), CAST({float(fill[p])!r} AS DOUBLE)) AS {FILLED_PREFIX}{p}"
             for p in predictors]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def forest(seed: int, num_trees: int = 100, max_depth: int = 8,
           weight_col: str | None = None) -> RandomForestRegressor:
    """Random forest that splits on variance; ``fit_demand_model`` gives it leaf medians."""
    forest_ = RandomForestRegressor(featuresCol=FEATURES_COLUMN, labelCol=LABEL_COLUMN, seed=seed,
                                    numTrees=num_trees, maxDepth=max_depth,
                                    featureSubsetStrategy="onethird", subsamplingRate=1.0)
    return forest_.setWeightCol(weight_col) if weight_col else forest_


def boosted_absolute(seed: int, max_iter: int = 40, max_depth: int = 5,
                     weight_col: str | None = None) -> GBTRegressor:
    """Gradient-boosted trees minimising absolute error."""
    boosted = GBTRegressor(featuresCol=FEATURES_COLUMN, labelCol=LABEL_COLUMN, seed=seed,
                           lossType="absolute", maxIter=max_iter, maxDepth=max_depth, stepSize=0.1)
    return boosted.setWeightCol(weight_col) if weight_col else boosted


def demand_pipeline(fill: dict, estimator, predictors=PREDICTORS, log_target: bool = True) -> Pipeline:
    used = usable_predictors(fill, predictors)
    if not used:
        raise ValueError("no predictor has a value in the training set")
    assembler = VectorAssembler(inputCols=[FILLED_PREFIX + p for p in used],
                                outputCol=FEATURES_COLUMN, handleInvalid="error")
    stages = [fill_stage(fill, used), assembler, estimator]
    if log_target:
        estimator.setLabelCol(LOG_LABEL_COLUMN).setPredictionCol(LOG_PREDICTION_COLUMN)
        stages.append(SQLTransformer(statement=f"SELECT *, GREATEST(EXPM1({LOG_PREDICTION_COLUMN}), 0D) "
                                               f"AS prediction FROM __THIS__"))
    return Pipeline(stages=stages)


def fit_demand_model(train: DataFrame, fill: dict, estimator, log_target: bool = True,
                     partitions: int = 8) -> PipelineModel:
    """Fit on (unfilled or filled) training rows; the label NULL reads as 0.

    A forest's leaves are given the medians of their labels.

    Bags of rows are drawn by a row's place in its partition, so rows are first
    dealt into a fixed number of partitions by key and put in order there.
    """
    keys = ["snapshot_date", "sku"]
    framed = with_label(train).repartition(partitions, *keys).sortWithinPartitions(*keys)
    if log_target:
        framed = framed.withColumn(LOG_LABEL_COLUMN, F.log1p(F.greatest(F.col(LABEL_COLUMN), F.lit(0.0))))
    if not isinstance(estimator, RandomForestRegressor):
        return demand_pipeline(fill, estimator, log_target=log_target).fit(framed)
    if log_target:
        estimator.setLabelCol(LOG_LABEL_COLUMN)
    estimator.setLeafCol(LEAVES_COLUMN).setPredictionCol(LOG_PREDICTION_COLUMN)
    grown = demand_pipeline(fill, estimator, log_target=False).fit(framed)
    weight = estimator.getWeightCol() if estimator.isSet(estimator.weightCol) else None
    return PipelineModel([*grown.stages, fit_leaf_medians(grown.transform(framed), LABEL_COLUMN, weight)])


def predict(model: Transformer, frame: DataFrame, keep=("snapshot_date", "sku")) -> DataFrame:
    """Raw model output per row (not floored)."""
    scored = model.transform(frame)
    cols = [c for c in keep if c in scored.columns]
    extra = [LABEL_COLUMN] if LABEL_COLUMN in scored.columns else []
    return scored.select(*cols, *extra, "prediction")


def save_model(model: PipelineModel, path: str) -> str:
    """Save the model, replacing one of the same path; a save that was cut short counts as none."""
    model.write().overwrite().save(path)
    mark_complete(SparkSession.active(), path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_predictors(model: PipelineModel) -> list[str]:
    """The predictors a fitted model was trained with, in its order."""
    assembler = next(stage for stage in model.stages if isinstance(stage, VectorAssembler))
    return [c.removeprefix(FILLED_PREFIX) for c in assembler.getInputCols()]


def segment_mae(scored: DataFrame, label: str = LABEL_COLUMN, prediction: str = "prediction") -> DataFrame:
    """MAE on rows with label 0 ('zero') and label > 0 ('positive').

    Negative labels belong to neither segment.
    """
    segment = F.when(F.col(label) == 0, "zero").when(F.col(label) > 0, "positive")
    return (scored.withColumn("segment", segment).where(F.col("segment").isNotNull())
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae")))


def sku_mae(scored: DataFrame, label: str = LABEL_COLUMN, prediction: str = "prediction") -> DataFrame:
    return (scored.groupBy("sku")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg(F.abs(F.col(label) - F.col(prediction))).alias("mae")))


def error_baselines(model: Transformer, train: DataFrame, test: DataFrame) -> DataFrame:
    """Test MAE of a model next to two baselines that need no model.

    One row per method: 'model', 'training_median' (always the exact median
    of the training labels) and 'last_window' (the previous window's sales,
    NULL read as 0). A model worth keeping beats both. The median is one
    distributed statistic; all three errors come from one aggregation over
    the scored test rows.
    """
    median = stats.to_fill_values(stats.exact_medians(with_label(train), [LABEL_COLUMN]), "median")[LABEL_COLUMN]
    scored = model.transform(with_label(test))
    label = F.col(LABEL_COLUMN)
    last_window = F.coalesce(F.col("sales_n").cast("double"), F.lit(0.0))
    errors = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(label - F.col("prediction"))).alias("model"),
        F.avg(F.abs(label - F.lit(median))).alias("training_median"),
        F.avg(F.abs(label - last_window)).alias("last_window"))
    return (errors.unpivot("n", ["model", "training_median", "last_window"], "method", "mae")
            .select("method", "n", "mae"))


def naive_forecast(frame: DataFrame, source: str = "sales_n") -> DataFrame:
    """Last-window forecast: the previous window's sales, NULL read as 0."""
    return frame.withColumn("prediction", F.coalesce(F.col(source).cast("double"), F.lit(0.0)))
