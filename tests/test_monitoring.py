"""Monitoring and backfill jobs: hand-worked cases and laws."""

import datetime as dt

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from conftest import data_dir
from demandlab.operators import assembly, monitoring
from demandlab.plans import backfill, features, modelling
from demandlab.plans import monitoring as jobs
from demandlab.plans.common import store
from tests.helpers import frames, money, product, ts

DAY = dt.date(2024, 3, 1)


def test_drift_is_the_greatest_gap_between_the_shares(spark):
    rows = lambda *values: spark.createDataFrame([(x,) for x in values], "p double")
    drift = lambda a, b: tuple(monitoring.predictor_drift(a, b, ["p"]).first())
    assert drift(rows(1.0, 2.0, 3.0, 4.0), rows(3.0, 4.0)) == ("p", 0.0, 0.0, 0.5)
    assert drift(rows(1.0, None, float("nan"), 2.0), rows(5.0)) == ("p", 0.5, 0.0, 1.0)
    assert drift(rows(1.0), rows(None)) == ("p", 0.0, 1.0, None)
    assert drift(rows(1.0), rows(1.0).limit(0)) == ("p", 0.0, None, None)


def test_rival_index_takes_each_rivals_lowest_price(spark):
    change = lambda item, price: (item, ts("2024-01-01 00:00:00"), money(price), None, None, None, None, None)
    tables = frames(spark, products=[product(1, 10), product(2, 20), product(3, 30)], price_changes=[change(1, 100), change(2, 20)],
                    competitor_quotes=[(1, 7, ts("2024-03-01 10:00:00"), money(95)), (1, 7, ts("2024-03-02 00:00:00"), money(90)),
                                       (2, 7, ts("2024-03-01 00:00:00"), money(30)), (3, 7, ts("2024-03-01 01:00:00"), money(1)),
                                       (1, None, ts("2024-03-01 01:00:00"), money(1)), (1, 8, ts("2024-03-01 01:00:00"), None)])
    items = tables.products().select("item_id", "sku")
    got = monitoring.rival_price_index(tables.competitor_quotes(), tables.price_changes(), items, [DAY]).collect()
    assert [tuple(r) for r in got] == [(DAY, 7, 2, 1, 100.0)]


def test_shuffling_hurts_only_what_the_model_uses(spark):
    rows = [(DAY, k, k % 7, float(k % 7), float(k), 1.0) for k in range(200)]
    test = spark.createDataFrame(rows, "snapshot_date date, sku long, sales long, used double, unused double, same double")
    model = SQLTransformer(statement="SELECT *, used + 0 * unused + same - 1 AS prediction FROM __THIS__")
    importance = lambda: {r.predictor: r for r in monitoring.predictor_importance(model, test, ["used", "unused", "same"], 3).collect()}
    got = importance()
    assert got["used"].mae == 0 and got["used"].mae_rise > 1 and got["unused"].mae_rise == got["same"].mae_rise == 0
    assert importance()["used"].mae_shuffled == pytest.approx(got["used"].mae_shuffled)
    assert monitoring.predictor_importance(model, test.limit(0), ["used"], 3).first().mae is None


def test_importance_covers_the_saved_models_predictors(spark):
    rows = jobs.predictor_importance(spark, data_dir("sf0.001")).collect()
    assert len(rows) == len({r.predictor for r in rows}) > 10 and len({r.mae for r in rows}) == 1
    assert all(abs(r.mae_rise) < 1e-9 for r in rows if r.predictor == "day_of_week")


def test_unmatched_keys_are_stored_with_their_row_counts(spark):
    audit = {r.source: r for r in jobs.input_reference_audit(spark, data_dir("odd")).collect()}
    stored = spark.read.parquet(store(spark, data_dir("odd"), "unmatched_keys")).groupBy("source").agg(F.sum("n").alias("n"))
    assert {r.source: r.n for r in stored.collect()} == {k: r.unmatched_rows for k, r in audit.items() if r.unmatched_rows}
    assert set(audit) == set(monitoring.REFERENCES)


def test_backfilled_dates_do_not_depend_on_each_other(spark):
    folder, days = data_dir("sf0.001"), (dt.date(2026, 12, 31), dt.date(2027, 1, 1))
    together = [tuple(r) for r in backfill.run_date_backfill(spark, folder, (*days, days[0])).collect()]
    assert [r[0] for r in together] == list(days) and all(r[5] >= r[4] for r in together)
    alone = tuple(backfill.run_date_backfill(spark, folder, days[:1]).first())
    assert alone[:4] == together[0][:4] and alone[4:] == pytest.approx(together[0][4:])


def test_backfilled_dates_share_one_build_of_their_days(spark, monkeypatch):
    built = []

    def counted(inputs, items, days, *rest, **options):
        built.append(len(days))
        return assembly.feature_table(inputs, items, days, *rest, **options)

    monkeypatch.setattr(features, "feature_table", counted)
    rows = backfill.run_date_backfill(spark, data_dir("sf0.001"), (dt.date(2026, 12, 30), dt.date(2027, 1, 1))).collect()
    assert len(rows) == 2 and built == [10, 2]


def test_a_date_without_training_rows_has_no_model(spark):
    day = dt.date(2020, 1, 1)
    row = backfill.run_date_backfill(spark, data_dir("sf0.001"), (day,)).first()
    assert row.test_rows > 0 and tuple(row)[2:] == (0, 0, None, None)
    assert not modelling.is_complete(spark, modelling.model_path(spark, data_dir("sf0.001"), cfg=backfill.DEFAULT.with_(run_date=day)))
