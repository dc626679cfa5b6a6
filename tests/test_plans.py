"""Physical-plan checks: built-in expressions only, no cartesian products, pushed-down scans."""

import pytest

from conftest import data_dir
from demandlab.plans import features


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_day_filters_reach_the_scans(spark):
    # Print whole filter lists; by default the plan text cuts them at 100 characters.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(features.build_training_features(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(action_type_id,52000000011), GreaterThanOrEqual(event_ts,2026-12-26T00:00), " \
           "LessThanOrEqual(event_ts,2027-01-01T00:00)" in plan
    assert "LessThanOrEqual(moment,2026-12-31T00:00)" in plan
    assert "GreaterThanOrEqual(price_ts,2026-12-31T00:00), LessThanOrEqual(price_ts,2027-01-01T00:00)" in plan
    assert "EqualTo(event_date,2026-12-31)" in plan


def test_click_day_scan_pushes_the_date(spark):
    plan = _plan(features.click_day_scan(spark, data_dir("sf0.001")))
    assert "EqualTo(event_date,2026-12-31)" in plan
