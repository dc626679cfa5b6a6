"""Result tables, feature-table storage and CSV exports.

Result tables are replaced, never appended to. The new rows are first written
beside the table, so a computation that fails leaves the old table as it was.
Day-partitioned tables (feature history) are rewritten one
snapshot_date partition at a time with dynamic partition overwrite, so a
rerun of a day replaces that day and leaves the others untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandlab.session import remove_folder

# Result table names by sink mode.
RESULT_TABLES = {
    "elasticity": "elasticity_curve",
    "optimal": "optimal_price",
    "error": "sku_error",
}


class ResultSink:
    """Replace-on-write result tables below one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def table_path(self, mode: str, table: str | None = None) -> str:
        if table is not None:
            return f"{self.root}/{table}"
        if mode not in RESULT_TABLES:
            raise ValueError(f"unknown result mode {mode!r} and no table name given; "
                             f"modes are {sorted(RESULT_TABLES)}")
        return f"{self.root}/{RESULT_TABLES[mode]}"

    def save(self, frame: DataFrame, mode: str, table: str | None = None) -> str:
        path = self.table_path(mode, table)
        staging = f"{path}.{uuid.uuid4().hex}"
        frame.write.parquet(staging)
        spark = frame.sparkSession
        spark.read.schema(frame.schema).parquet(staging).write.mode("overwrite").parquet(path)
        remove_folder(spark, staging)
        return path

    def load(self, spark: SparkSession, mode: str, table: str | None = None) -> DataFrame:
        return spark.read.parquet(self.table_path(mode, table))


def write_days(frame: DataFrame, path: str, partition_column: str = "snapshot_date") -> None:
    """Replace exactly the day partitions present in ``frame``."""
    (frame.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column)
     .parquet(path))


def read_days(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def run_dated_name(run_date: dt.date, name: str) -> str:
    """File name prefixed with the run date, e.g. ``2027-01-01test.csv``."""
    return run_date.strftime("%Y-%m-%d") + name


def export_csv(frame: DataFrame, folder: str, run_date: dt.date, name: str) -> str:
    """Write ``frame`` as CSV with a header, replacing an earlier export of the date."""
    path = f"{folder.rstrip('/')}/{run_dated_name(run_date, name)}"
    frame.write.mode("overwrite").option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)
