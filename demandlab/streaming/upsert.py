"""Replacing partitions of a stored table from micro-batches.

Streaming aggregations in update mode emit, per micro-batch, the full new
value of every key that changed. ``upsert_partitions`` rewrites only the
partitions those keys live in. The merged rows are first written to a staging
folder named by the micro-batch, and only then replace the table's partitions.
If the job stops while it replaces them, the restarted stream replays the
micro-batch from its staging folder and does not look at the damaged table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlab.session import is_complete, mark_complete, path_exists, remove_folder


def replace_partitions(spark: SparkSession, merged: Callable[[], DataFrame], batch_id: int, path: str, partition_column: str,
                       schema: T.StructType) -> None:
    """Put the rows of ``merged`` in place of the partitions they belong to.

    A staging folder that an earlier run left behind is read once, to finish
    what that run began; it is then marked and no longer counts.
    """
    staging = f"{path}.staging/{batch_id}"
    replayed = path_exists(spark, staging + "/_SUCCESS") and not is_complete(spark, staging)
    if not replayed:
        merged().write.mode("overwrite").parquet(staging)
    (spark.read.schema(schema).parquet(staging)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))
    if replayed:
        mark_complete(spark, staging)
    else:
        remove_folder(spark, staging)


def upsert_partitions(batch: DataFrame, batch_id: int, path: str, keys: list[str], partition_column: str) -> None:
    """Put the batch's rows in place of the stored ones of equal ``keys``."""
    spark = batch.sparkSession

    def merged() -> DataFrame:
        if not path_exists(spark, path):
            return batch
        touched = [row[0] for row in batch.select(partition_column).distinct().collect()]
        stored = spark.read.schema(batch.schema).parquet(path).where(F.col(partition_column).isin(touched))
        return stored.join(batch.select(*keys), keys, "left_anti").unionByName(batch)

    replace_partitions(spark, merged, batch_id, path, partition_column, batch.schema)
