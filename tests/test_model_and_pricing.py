import datetime as dt
import json
import random

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from demandlab.operators import dataset, model as dm
from demandlab.session import path_exists
from demandlab.sources.schemas import FEATURE_SCHEMA

DAY = dt.date(2024, 3, 1)


def _planted(spark, days, seed):
    """Rows whose demand falls with price: sales ~ 40 - price / 5 plus noise."""
    rng = random.Random(seed)
    rows = []
    for d in days:
        for sku in range(300):
            price = rng.uniform(20, 180)
            sales = max(0, int(round(40 - price / 5 + rng.gauss(0, 2))))
            recent = max(0, int(round(40 - price / 5 + rng.gauss(0, 3))))
            row = {f.name: None for f in FEATURE_SCHEMA.fields}
            row.update(snapshot_date=d, sku=sku, sales=sales if sales > 0 else None, sales_n=recent,
                       sales_4n=recent * 4, web_price=price, start_price=price, base_price=price * 0.6,
                       day_of_week=d.isoweekday() % 7 + 1)
            rows.append(tuple(row[f.name] for f in FEATURE_SCHEMA.fields))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_forest_beats_the_median_and_survives_a_save(spark, scratch):
    train = _planted(spark, [DAY - dt.timedelta(days=k) for k in range(2, 5)], 1)
    test = _planted(spark, [DAY], 2)
    fill = dataset.fill_values(dataset.fill_label(train))
    fitted = dm.fit_demand_model(train, fill, dm.forest(seed=3, num_trees=20, max_depth=6))
    scored = dm.predict(fitted, dm.with_label(test))
    mae = scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    median = dm.with_label(train).agg(F.median("label")).first()[0]
    baseline = dm.with_label(test).agg(F.avg(F.abs(F.col("label") - F.lit(median)))).first()[0]
    assert mae < baseline
    assert scored.where(F.col("prediction") < 0).count() == 0

    path = dm.save_model(fitted, scratch + "/model")
    dm.save_model(fitted, scratch + "/model")
    loaded = dm.predict(dm.load_model(path), dm.with_label(test)).withColumnRenamed("prediction", "again")
    joined = scored.join(loaded, ["snapshot_date", "sku"])
    assert joined.count() == test.count()
    assert joined.where(F.col("prediction") != F.col("again")).count() == 0


def test_runs_of_other_parameters_have_their_own_model(spark):
    from conftest import data_dir
    from demandlab.plans import modelling

    runs = [modelling.DEFAULT, *(modelling.DEFAULT.with_(**x) for x in ({"n": 7}, {"seed": 1}, {"sale_code": 52000000012}))]
    assert len({modelling.model_path(spark, data_dir("sf0.001"), cfg=cfg) for cfg in runs}) == 4
    assert len({modelling.result_sink(spark, data_dir("sf0.001"), cfg).root for cfg in runs}) == 4


def test_no_training_days_give_no_model_and_no_rows(spark):
    from conftest import data_dir
    from demandlab.plans import modelling

    cfg = modelling.DEFAULT.with_(run_date=dt.date(2020, 1, 1))
    for job in (modelling.demand_model_train_evaluate, modelling.forest_training, modelling.model_error_baselines, modelling.model_save_reload):
        assert job(spark, data_dir("sf0.001"), cfg=cfg).count() == 0
    assert not path_exists(spark, modelling.model_path(spark, data_dir("sf0.001"), cfg=cfg))


def test_absolute_loss_boosting_beats_the_median(spark):
    train = _planted(spark, [DAY - dt.timedelta(days=k) for k in range(2, 4)], 4)
    test = _planted(spark, [DAY], 5)
    fill = dataset.fill_values(dataset.fill_label(train))
    fitted = dm.fit_demand_model(train, fill, dm.boosted_absolute(seed=3, max_iter=15))
    scored = dm.predict(fitted, dm.with_label(test))
    mae = scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    median = dm.with_label(train).agg(F.median("label")).first()[0]
    baseline = dm.with_label(test).agg(F.avg(F.abs(F.col("label") - F.lit(median)))).first()[0]
    assert mae < baseline


def test_segment_mae_hand_case(spark):
    frame = spark.createDataFrame([(0.0, 1.0), (0.0, 0.0), (4.0, 3.0), (6.0, 9.0), (-1.0, 5.0)],
                                  "label double, prediction double")
    got = {r.segment: (r.n, r.mae) for r in dm.segment_mae(frame).collect()}
    assert got == {"zero": (2, 0.5), "positive": (2, 2.0)}


def test_forest_on_the_given_tables_beats_the_training_median(spark):
    from conftest import data_dir
    from demandlab.plans import modelling

    trained = modelling.train_demand_model(spark, data_dir("sf0.01"), "forest")
    test = dm.with_label(trained.test)
    scored = dm.predict(trained.model, test)
    mae = scored.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    median = dm.with_label(trained.train).agg(F.median("label")).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("label") - F.lit(median)))).first()[0]
    assert scored.count() == test.count() > 0
    assert mae < baseline


def test_error_baselines_match_a_brute_force_computation(spark):
    import statistics

    def frame(rows):
        data = []
        for sku, sales, sales_n, price in rows:
            row = {f.name: None for f in FEATURE_SCHEMA.fields}
            row.update(snapshot_date=DAY, sku=sku, sales=sales, sales_n=sales_n, web_price=price)
            data.append(tuple(row[f.name] for f in FEATURE_SCHEMA.fields))
        return spark.createDataFrame(data, FEATURE_SCHEMA)

    train = frame([(1, 3, 1, 10.0), (2, None, 0, 12.0), (3, 1, None, 9.0), (4, 8, 2, 20.0)])
    test = frame([(1, None, 2, 10.0), (2, 4, None, 11.0), (3, 0, 1, 15.0), (5, -1, 3, 8.0)])
    # A stand-in model: demand is a tenth of the price.
    model = SQLTransformer(statement="SELECT *, web_price / 10 AS prediction FROM __THIS__")
    got = {r.method: (r.n, r.mae) for r in dm.error_baselines(model, train, test).collect()}

    median = statistics.median([3, 0, 1, 8])
    labels = [0, 4, 0, -1]
    expected = {
        "model": sum(abs(y - p / 10) for y, p in zip(labels, [10.0, 11.0, 15.0, 8.0])) / 4,
        "training_median": sum(abs(y - median) for y in labels) / 4,
        "last_window": sum(abs(y - w) for y, w in zip(labels, [2, 0, 1, 3])) / 4,
    }
    assert set(got) == set(expected)
    for method, mae in expected.items():
        assert got[method][0] == 4
        assert abs(got[method][1] - mae) < 1e-9


def test_error_history_keeps_one_set_of_rows_per_run_date(spark):
    from conftest import data_dir
    from demandlab.plans import modelling

    first = modelling.model_error_history(spark, data_dir("sf0.001")).collect()
    again = modelling.model_error_history(spark, data_dir("sf0.001")).collect()
    for rows in (first, again):
        rows = [r for r in rows if r.run_date == modelling.DEFAULT.run_date]
        assert sorted(r.method for r in rows) == ["last_window", "model", "training_median"]
        assert all(r.n > 0 and r.mae >= 0 for r in rows)
