"""Column statistics used for imputation: exact and approximate medians, modes.

All of them run as distributed aggregations over a long (column, value)
view of the frame, so the work spreads over every executor:

* The exact median avoids holding one column's values in one task. A first
  pass takes the count and a narrow rank bracket around the middle from an
  approximate quantile sketch; a second pass counts the values below the
  bracket and ranks only the distinct values inside it, a set whose size is
  bounded by the sketch's rank error, not by the data.
* The approximate median is that sketch alone (bounded memory).
* The mode is a count per (column, value) followed by two grouped maxima, so
  a column with many distinct values is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketch accuracy of the median bracket; the rank error is count / accuracy.
BRACKET_ACCURACY = 100_000
# Rank error bound of the approximate median (1% of the count).
APPROX_RELATIVE_ERROR = 0.01

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def numeric_columns(frame: DataFrame, exclude=("sku", "snapshot_date")) -> list[str]:
    return [f.name for f in frame.schema.fields
            if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def text_columns(frame: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in frame.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def long_values(frame: DataFrame, columns: list[str], value_type: str = "double") -> DataFrame:
    """(column_name, value) rows of the given columns, NULL values dropped."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
        for c in columns]))
    return (frame.select(pairs.alias("p")).select("p.*")
            .where(F.col("value").isNotNull()))


def _column_names(frame: DataFrame, columns: list[str]) -> DataFrame:
    spark = frame.sparkSession
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def exact_medians(frame: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, median, n): exact median of non-NULL values as double.

    For an even count the median is the mean of the two middle values.
    Columns without a value get a NULL median and n = 0. Two passes over the
    data: a sketch pass for count and bracket, then one histogram pass that
    keeps only the distinct values inside the bracket.
    """
    values = long_values(frame, columns)
    half = 3.0 / BRACKET_ACCURACY
    summary = (values.groupBy("column_name")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.percentile_approx("value", [max(0.0, 0.5 - half), min(1.0, 0.5 + half)],
                                        BRACKET_ACCURACY).alias("bracket"))
               .select("column_name", "n",
                       F.col("bracket")[0].alias("lo"), F.col("bracket")[1].alias("hi"),
                       # 0-based ranks of the two middle values
                       F.floor((F.col("n") - 1) / 2).alias("r1"), F.floor(F.col("n") / 2).alias("r2")))
    # One summary row per column, so the broadcast side is bounded by the column count.
    value = F.col("value")
    place = (F.when(value < F.col("lo"), F.lit(-1)).when(value > F.col("hi"), F.lit(1)).otherwise(F.lit(0)))
    histogram = (values.join(F.broadcast(summary.select("column_name", "lo", "hi")), "column_name")
                 .groupBy("column_name", place.alias("place"), F.when(place == 0, value).alias("value"))
                 .agg(F.count(F.lit(1)).alias("cnt")))
    per_column = Window.partitionBy("column_name")
    upto = per_column.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    # The histogram holds, per column, two outside counts and the distinct bracket values only.
    ranked = (histogram
              .withColumn("below", F.sum(F.when(F.col("place") == -1, F.col("cnt")).otherwise(0)).over(per_column))
              .where(F.col("place") == 0)
              .withColumn("last_rank", F.col("below") + F.sum("cnt").over(upto) - 1)
              .withColumn("first_rank", F.col("last_rank") - F.col("cnt") + 1))

    def value_at(rank: str):
        hit = (F.col("first_rank") <= F.col(rank)) & (F.col(rank) <= F.col("last_rank"))
        return F.min(F.when(hit, F.col("value")))

    picks = (ranked.join(F.broadcast(summary.select("column_name", "r1", "r2")), "column_name")
             .groupBy("column_name").agg(value_at("r1").alias("v1"), value_at("r2").alias("v2")))
    result = (summary.select("column_name", "n").join(picks, "column_name", "left")
              .select("column_name", ((F.col("v1") + F.col("v2")) / 2).alias("median"), "n"))
    return (_column_names(frame, columns).join(result, "column_name", "left")
            .select("column_name", "median", F.coalesce("n", F.lit(0)).alias("n")))


def approx_medians(frame: DataFrame, columns: list[str],
                   relative_error: float = APPROX_RELATIVE_ERROR) -> DataFrame:
    """(column_name, approx_median, n) with rank error at most relative_error * n."""
    accuracy = int(round(1.0 / relative_error))
    values = long_values(frame, columns)
    result = (values.groupBy("column_name")
              .agg(F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
                   F.count(F.lit(1)).alias("n")))
    return (_column_names(frame, columns).join(result, "column_name", "left")
            .select("column_name", "approx_median", F.coalesce("n", F.lit(0)).alias("n")))


def modes(frame: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, mode): most frequent non-NULL value, ties to the smallest."""
    values = long_values(frame, columns, "string")
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    top = counts.groupBy("column_name").agg(F.max("cnt").alias("cnt"))
    best = (counts.join(top, ["column_name", "cnt"])
            .groupBy("column_name").agg(F.min("value").alias("mode")))
    return _column_names(frame, columns).join(best, "column_name", "left").select("column_name", "mode")


def to_fill_values(stats: DataFrame, value_column: str) -> dict:
    """Collect a per-column statistic (one row per column) into a dict."""
    return {r["column_name"]: r[value_column] for r in stats.collect()}


def prefix_sums(rows: DataFrame, group: str, order: str, columns: list[str]) -> DataFrame:
    """Add ``<column>_to``: the sum over the group's rows up to this one.

    Rows are split into ranges of (group, order). Sums run inside each range,
    and the few range totals carry them on, so that no task holds a whole group.
    """
    ranged = rows.repartitionByRange(group, order).withColumn("range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "range").agg(*[F.sum(c).alias(c) for c in columns])
    starts = totals.select(group, "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_start") for c in columns])
    inside = Window.partitionBy(group, "range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.select("*", *[F.sum(c).over(inside).alias(f"{c}_in") for c in columns]).join(starts, [group, "range"])
            .select(*rows.columns, *[(F.col(f"{c}_start") + F.col(f"{c}_in")).alias(f"{c}_to") for c in columns]))
