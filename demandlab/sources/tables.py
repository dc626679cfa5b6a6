"""Access to the raw input tables.

``Inputs`` reads each table from a folder of Parquet files (one file or
folder per table, named after the table) with its declared schema. The same
tables can come from a relational warehouse through ``read_jdbc_table``,
which splits the read over a numeric column so that many executors fetch
disjoint ranges in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.sources import schemas


class Inputs:
    """Lazily opened input tables below one folder."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            schema = schemas.TABLES[name]
            self._cache[name] = self.spark.read.schema(schema).parquet(self.path(name))
        return self._cache[name]

    def products(self) -> DataFrame:
        return self.table("products")

    def brands(self) -> DataFrame:
        return self.table("brands")

    def product_types(self) -> DataFrame:
        return self.table("product_types")

    def price_targets(self) -> DataFrame:
        return self.table("price_targets")

    def order_events(self) -> DataFrame:
        return self.table("order_events")

    def price_changes(self) -> DataFrame:
        return self.table("price_changes")

    def competitor_quotes(self) -> DataFrame:
        return self.table("competitor_quotes")

    def nav_categories(self) -> DataFrame:
        return self.table("nav_categories")

    def site_events(self) -> DataFrame:
        return self.table("site_events")


class FrameInputs(Inputs):
    """Inputs backed by DataFrames already in hand (tests, other sources)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        super().__init__(spark, "")
        self._cache = dict(frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.createDataFrame([], schemas.TABLES[name])
        return self._cache[name]


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    properties: dict | None = None) -> DataFrame:
    """Read one input from a relational database with its declared columns.

    With a partition column and bounds, Spark issues ``num_partitions``
    range queries in parallel. Filters on the result are pushed into the
    remote query where the dialect allows.
    """
    options = dict(properties or {})
    options.update({"url": url, "dbtable": table})
    if partition_column is not None:
        options.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    frame = spark.read.format("jdbc").options(**options).load()
    schema = schemas.TABLES[name]
    return frame.select([frame[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def stream_source(root: str, name: str, suffix: str = ".parquet") -> str:
    """Path to stream a table from: its folder, or a pattern matching its single file.

    File stream sources watch a folder or a glob pattern. Wrapping the last
    character in brackets turns a one-file table path into a pattern that
    matches exactly that file, so single-file tables stream too.
    """
    path = f"{root.rstrip('/')}/{name}{suffix}"
    return f"{path[:-1]}[{path[-1]}]"
