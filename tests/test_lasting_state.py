"""What later runs and later sessions find of what earlier ones stored."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from demandlab.config import RunConfig
from demandlab.plans import features, incremental, modelling
from demandlab.plans.common import store
from demandlab.session import is_complete, shared_root
from demandlab.streaming.upsert import upsert_partitions


def test_the_shared_folder_outlives_the_session(spark):
    own = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert own.rpartition("/")[0] == shared_root(spark).removeprefix("file:").rstrip("/")


def test_fits_are_equal_whatever_the_shuffle_partitions(spark):
    def fitted(partitions):
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = {r.sku: r.prediction for r in modelling.forest_training(spark, data_dir("sf0.001")).collect()}
        spark.conf.set("spark.sql.shuffle.partitions", before)
        return rows
    first = fitted("3")
    assert first and first == fitted("11")


def test_every_run_date_stays_in_the_error_history(spark):
    dates = [dt.date(2026, 12, 31), dt.date(2027, 1, 1)]
    for day in dates:
        rows = modelling.model_error_history(spark, data_dir("sf0.001"), cfg=RunConfig(run_date=day)).collect()
    assert {r.run_date for r in rows} == set(dates)


def test_refresh_settles_and_fills_missed_days(spark):
    folder = data_dir("sf0.001")
    _, log = incremental.refreshed_history_paths(spark, folder)

    def built(day):
        before = spark.read.parquet(log).count() if day > dt.date(2026, 12, 20) else 0
        incremental.daily_feature_refresh(spark, folder, cfg=RunConfig(run_date=day)).count()
        days = [r.snapshot_date for r in spark.read.parquet(log).where(F.col("run_date") == day).collect()]
        return days[-(spark.read.parquet(log).count() - before):]

    built(dt.date(2026, 12, 20))
    incremental.daily_feature_refresh(spark, folder, cfg=RunConfig(run_date=dt.date(2026, 12, 21)))
    later = built(dt.date(2026, 12, 24))
    assert sorted(later) == [dt.date(2026, 12, d) for d in (21, 22, 23)]


def test_a_replayed_micro_batch_restores_a_damaged_table(spark, scratch):
    table = scratch + "/table"
    rows = lambda *x: spark.createDataFrame(x, "item_id long, units long, day string")
    upsert_partitions(rows((1, 5, "a"), (2, 6, "a"), (3, 7, "b")), 0, table, ["item_id"], "day")
    # As if the job had stopped after it had staged batch 1 and deleted the old files.
    merged = rows((1, 50, "a"), (2, 6, "a"))
    merged.write.parquet(table + ".staging/1")
    rows((9, 9, "a")).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(table)
    upsert_partitions(rows((1, 50, "a")), 1, table, ["item_id"], "day")
    got = {r.item_id: r.units for r in spark.read.parquet(table).collect()}
    assert got == {1: 50, 2: 6}


def test_click_key_cleaning_stores_rejects_per_date(spark):
    folder = data_dir("sf0.001")
    kept = features.click_key_cleaning(spark, folder).count()
    rejected = spark.read.parquet(store(spark, folder, "click_key_rejects")).agg(F.sum("rejected_events")).first()[0]
    assert rejected > 0 and kept + rejected == spark.read.parquet(folder + "/site_events.parquet").count()
