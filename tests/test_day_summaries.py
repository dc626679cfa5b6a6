"""Medians of spans from stored daily summaries, against the values themselves."""

import datetime as dt
import random

from conftest import data_dir
from demandlab.operators.day_summaries import day_summaries, medians_of_spans
from demandlab.operators.model import PREDICTORS
from demandlab.plans import datasets
from demandlab.plans.features import build_training_features


def assert_median(row, values):
    """At most 51 percent of the values lie below the median, at least 49 percent at or below it."""
    present = [float(x) for x in values if x is not None and x == x]
    assert row.n == len(present)
    if not present:
        assert row.approx_median is None
        return
    assert row.approx_median in present
    assert sum(x < row.approx_median for x in present) <= 0.51 * len(present)
    assert sum(x <= row.approx_median for x in present) >= 0.49 * len(present)


def test_any_span_within_the_bound(spark):
    rnd, days = random.Random(2), [dt.date(2024, 1, d) for d in range(1, 11)]
    rows = [(day, rnd.choice([None, float("nan"), rnd.gauss(k, 5), float(rnd.randint(0, 3))]), None) for k, day in enumerate(days) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "snapshot_date date, a double, b long")
    spans = {days[0]: days[:1], days[6]: days[:7], days[9]: days}
    got = medians_of_spans(day_summaries(frame, ["a", "b"]), spans).collect()
    assert len(got) == 6
    for row in got:
        assert_median(row, [r[1 if row.predictor == "a" else 2] for r in rows if r[0] in spans[row.end_date]])


def test_weeks_of_the_given_tables(spark):
    got = datasets.rolling_predictor_medians(spark, data_dir("sf0.001")).collect()
    assert len(got) == len({(r.end_date, r.predictor) for r in got}) == 86 * 19 and {r.predictor for r in got} == set(PREDICTORS)
    end = max(r.end_date for r in got)
    week = build_training_features(spark, data_dir("sf0.001"), range(1, 8)).collect()
    for row in got:
        if row.end_date == end:
            assert_median(row, [r[row.predictor] for r in week])
