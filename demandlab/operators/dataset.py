"""Training and test sets: label segments, class balancing, imputation, split.

Balancing keeps, per training day, every row with positive sales and as many
rows with a missing label, drawn without replacement; rows whose label is
zero or negative are dropped. The draw ranks a day's missing-label rows by a
seeded hash of (day, sku). To avoid ranking a whole day in one task, rows are
first counted per (day, hash bucket); a small per-day table then names the
bucket that holds the cut-off, and only that bucket's rows are ranked. Every
other row is kept or dropped by comparing its bucket with the cut-off bucket.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.sampling import hash_bucket, row_hash, uniform
from demandlab.operators import stats

LABEL = "sales"
KEYS = ["snapshot_date", "sku"]


def label_segments(features: DataFrame) -> DataFrame:
    """Segment of each row: 'positive', 'nonpositive' or 'missing' label."""
    sales = F.col(LABEL)
    segment = (F.when(sales.isNull(), "missing").when(sales > 0, "positive").otherwise("nonpositive"))
    return features.withColumn("segment", segment)


def fill_label(features: DataFrame) -> DataFrame:
    """A missing label reads as zero units sold."""
    return features.withColumn(LABEL, F.coalesce(F.col(LABEL), F.lit(0).cast("bigint")))


def _day_counts(features: DataFrame) -> DataFrame:
    """Per day: P rows with sales > 0 and M rows with a missing label."""
    return (features.groupBy("snapshot_date")
            .agg(F.sum(F.when(F.col(LABEL) > 0, 1).otherwise(0)).alias("positives"),
                 F.sum(F.when(F.col(LABEL).isNull(), 1).otherwise(0)).alias("missing")))


def balanced_sample(features: DataFrame, seed: int, keep_whole=()) -> DataFrame:
    """Exact balancing per snapshot day; days in ``keep_whole`` pass unsampled.

    Per day with P positive and M missing-label rows the result holds the P
    positive rows and min(P, M) missing-label rows. The same seed and data
    always give the same rows.
    """
    whole = [d for d in keep_whole]
    in_whole = F.col("snapshot_date").isin(whole) if whole else F.lit(False)
    kept_whole = features.where(in_whole)
    rest = features.where(~in_whole)

    positives = rest.where(F.col(LABEL) > 0)
    missing = (rest.where(F.col(LABEL).isNull())
               .withColumn("_h", row_hash(seed, F.col("snapshot_date"), F.col("sku")))
               .withColumn("_b", hash_bucket(F.col("_h"))))

    # Small tables: one row per (day, bucket), then one row per day.
    buckets = missing.groupBy("snapshot_date", "_b").agg(F.count(F.lit(1)).alias("cnt"))
    running = Window.partitionBy("snapshot_date").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    quota = _day_counts(rest).select(
        "snapshot_date", F.least("positives", "missing").alias("quota"))
    cut = (buckets.withColumn("upto", F.sum("cnt").over(running))
           .join(quota, "snapshot_date")
           .where((F.col("upto") >= F.col("quota")) & (F.col("upto") - F.col("cnt") < F.col("quota")))
           .select("snapshot_date", F.col("_b").alias("cut_bucket"),
                   (F.col("quota") - (F.col("upto") - F.col("cnt"))).alias("need")))

    # The cut table has at most one row per snapshot day of the run.
    tagged = missing.join(F.broadcast(cut), "snapshot_date", "inner")
    below = tagged.where(F.col("_b") < F.col("cut_bucket"))
    order = Window.partitionBy("snapshot_date", "_b").orderBy("_h", "sku")
    at_cut = (tagged.where(F.col("_b") == F.col("cut_bucket"))
              .withColumn("_r", F.row_number().over(order))
              .where(F.col("_r") <= F.col("need")))
    drawn = below.select(*features.columns).unionByName(at_cut.select(*features.columns))
    return kept_whole.unionByName(positives).unionByName(drawn)


def balance_weights(population: DataFrame, sample: DataFrame, weight: str = "sample_weight") -> DataFrame:
    """Add inverse-inclusion weights to a balanced sample.

    A day's M missing-label rows are represented by the K drawn ones, so each
    drawn row stands for M / K rows; every other row stands for itself. A
    model fitted with these weights learns the population's label mix while
    training only on the balanced rows. The weight table has one row per day.
    """
    if weight in sample.columns:
        raise ValueError(f"the sample already has a column named {weight!r}")
    missing = F.sum(F.col(LABEL).isNull().cast("int"))
    m = population.groupBy("snapshot_date").agg(missing.alias("_m"))
    k = sample.groupBy("snapshot_date").agg(missing.alias("_k"))
    rates = m.join(k, "snapshot_date").select(
        "snapshot_date", F.when(F.col("_k") > 0, F.col("_m") / F.col("_k")).otherwise(F.lit(1.0)).alias("_w"))
    return (sample.join(F.broadcast(rates), "snapshot_date", "left")
            .withColumn(weight, F.when(F.col(LABEL).isNull(), F.coalesce(F.col("_w"), F.lit(1.0)))
                        .otherwise(F.lit(1.0)))
            .drop("_w"))


def approx_balanced_sample(features: DataFrame, seed: int, keep_whole=()) -> DataFrame:
    """Balancing by a per-day keep rate min(1, P / M) instead of an exact count.

    Each missing-label row is kept when a seeded hash of (day, sku) falls
    below the rate: no ranking at all, one small join of per-day rates.
    """
    whole = [d for d in keep_whole]
    in_whole = F.col("snapshot_date").isin(whole) if whole else F.lit(False)
    rest = features.where(~in_whole)
    rates = _day_counts(rest).select(
        "snapshot_date",
        F.when(F.col("missing") > 0, F.least(F.lit(1.0), F.col("positives") / F.col("missing")))
        .otherwise(F.lit(0.0)).alias("rate"))
    drawn = (rest.where(F.col(LABEL).isNull())
             .join(F.broadcast(rates), "snapshot_date")
             .where(uniform(seed, F.col("snapshot_date"), F.col("sku")) < F.col("rate"))
             .select(*features.columns))
    return (features.where(in_whole)
            .unionByName(rest.where(F.col(LABEL) > 0))
            .unionByName(drawn))


def train_test_split(features: DataFrame, test_day: dt.date, training_days=None) -> DataFrame:
    """Add ``split``: 'test' on the test day, 'train' on every other day."""
    if training_days is not None and test_day in set(training_days):
        raise ValueError(f"{test_day} is listed as a training day and as the test day")
    is_test = F.col("snapshot_date") == F.lit(test_day).cast("date")
    return features.withColumn("split", F.when(is_test, "test").otherwise("train"))


def predictor_columns(frame: DataFrame, exclude=("sku", "snapshot_date", LABEL)) -> list[str]:
    return stats.numeric_columns(frame, exclude=exclude)


def fill_values(frame: DataFrame, exact: bool = True) -> dict:
    """Median of every numeric column but keys and label, mode of every text column.

    The statistics are computed on the cluster; only one value per column
    comes back, to be applied as literals.
    """
    numeric = predictor_columns(frame)
    values = {}
    if numeric:
        medians = stats.exact_medians(frame, numeric) if exact else \
            stats.approx_medians(frame, numeric).withColumnRenamed("approx_median", "median")
        values.update(stats.to_fill_values(medians, "median"))
    text = stats.text_columns(frame)
    if text:
        values.update(stats.to_fill_values(stats.modes(frame, text), "mode"))
    return values


def apply_fill(frame: DataFrame, values: dict) -> DataFrame:
    """Fill NULLs with the given values; numeric columns become double.

    A column whose value is None (NULL throughout) stays NULL.
    """
    text = set(stats.text_columns(frame))
    out = []
    for c in frame.columns:
        if c not in values:
            out.append(F.col(c))
        elif c in text:
            out.append(F.coalesce(F.col(c), F.lit(values[c])).alias(c))
        else:
            fill = F.lit(values[c]).cast("double")
            out.append(F.coalesce(F.col(c).cast("double"), fill).alias(c))
    return frame.select(*out)


def impute(frame: DataFrame, exact: bool = True) -> tuple[DataFrame, dict]:
    """Label NULL -> 0, then fill other columns from this frame's own statistics."""
    labelled = fill_label(frame)
    values = fill_values(labelled, exact)
    return apply_fill(labelled, values), values
