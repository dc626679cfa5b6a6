"""Stored daily summaries of feature columns, from which medians of any span of days follow.

A day and column are kept as a quantile sketch and an exact count. Sketches
merge, so the median of a week or a quarter costs one small row for each of its
days and no pass over the features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Merged sketches of this size are off by about 0.3 percent of the ranks at most.
SKETCH_SIZE = 1000

SUMMARY_SCHEMA = T.StructType([
    T.StructField("predictor", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("snapshot_date", T.DateType()),
])


def day_summaries(features: DataFrame, columns: list[str]) -> DataFrame:
    """One row per snapshot_date and column: its present values, counted and sketched. NULL and NaN are absent."""
    values = F.array(*[F.struct(F.lit(c).alias("predictor"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("value")) for c in columns])
    return (features.select("snapshot_date", F.explode(values).alias("x")).select("snapshot_date", "x.*")
            .groupBy("predictor", "snapshot_date").agg(F.count("value").alias("n"), F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
            .select(*SUMMARY_SCHEMA.fieldNames()))


def medians_of_spans(summaries: DataFrame, spans: dict[dt.date, list[dt.date]]) -> DataFrame:
    """end_date, predictor, approx_median and n for each span, given as its name's date and its days.

    approx_median is one of the span's values; it is NULL where there is none.
    """
    days = summaries.sparkSession.createDataFrame([(end, day) for end, own in spans.items() for day in own], "end_date date, snapshot_date date")
    wanted = sorted({day for own in spans.values() for day in own})
    merged = (summaries.where(F.col("snapshot_date").isin(wanted)).join(F.broadcast(days), "snapshot_date").groupBy("end_date", "predictor")
              .agg(F.sum("n").alias("n"), F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch")))
    median = F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)))
    return merged.select("end_date", "predictor", median.alias("approx_median"), "n")
