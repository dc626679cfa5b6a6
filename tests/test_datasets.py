import datetime as dt
import random
import statistics

import pytest

from demandlab.operators import dataset, stats
from pyspark.sql import Row

D1 = dt.date(2024, 3, 1)
D2 = dt.date(2024, 3, 2)


def _features(spark, rows):
    return spark.createDataFrame([Row(snapshot_date=d, sku=s, sales=v, price=float(s)) for d, s, v in rows],
                                 "snapshot_date date, sku bigint, sales bigint, price double")


def _labels(frame):
    return sorted((r.snapshot_date, r.sku, r.sales) for r in frame.collect())


def test_balancing_keeps_positives_and_as_many_missing_labels(spark):
    rows = [(D2, 1, 3), (D2, 2, 1), (D2, 3, None), (D2, 4, None), (D2, 5, None), (D2, 6, None), (D2, 7, None),
            (D2, 8, 0), (D2, 9, -2)]
    got = _labels(dataset.balanced_sample(_features(spark, rows), seed=42))
    assert [r for r in got if r[2] is not None] == [(D2, 1, 3), (D2, 2, 1)]
    assert len([r for r in got if r[2] is None]) == 2


def test_test_day_is_kept_whole(spark):
    rows = [(D1, 1, 3), (D1, 2, 1), (D1, 3, None), (D1, 4, None), (D1, 5, None), (D1, 8, 0), (D1, 9, -2)]
    got = _labels(dataset.balanced_sample(_features(spark, rows), seed=42, keep_whole=[D1]))
    assert len(got) == 7


def test_short_of_missing_labels_keeps_them_all(spark):
    rows = [(D2, 1, 3), (D2, 2, 1), (D2, 3, 5), (D2, 4, None)]
    assert len(_labels(dataset.balanced_sample(_features(spark, rows), seed=1))) == 4


def test_balancing_is_exact_and_seeded_on_many_rows(spark):
    rng = random.Random(7)
    rows = []
    for day in (D1, D2):
        for sku in range(3000):
            rows.append((day, sku, rng.choice([None, None, None, 1, 2, 0])))
    frame = _features(spark, rows)
    first = _labels(dataset.balanced_sample(frame, seed=42))
    again = _labels(dataset.balanced_sample(frame, seed=42))
    other = _labels(dataset.balanced_sample(frame, seed=43))
    assert first == again and first != other
    for day in (D1, D2):
        positives = sum(1 for d, _, v in rows if d == day and v is not None and v > 0)
        kept_missing = sum(1 for d, _, v in first if d == day and v is None)
        assert kept_missing == positives


def test_balancing_matches_a_brute_force_ranking(spark):
    import hashlib
    rng = random.Random(3)
    rows = [(D1, sku, rng.choice([None, None, 4])) for sku in range(500)]
    got = {(d, s) for d, s, v in _labels(dataset.balanced_sample(_features(spark, rows), seed=9)) if v is None}
    missing = [(d, s) for d, s, v in rows if v is None]
    quota = min(len(missing), sum(1 for _, _, v in rows if v))
    ranked = sorted(missing, key=lambda k: (hashlib.md5(f"9:{k[0].isoformat()}:{k[1]}".encode()).hexdigest(), k[1]))
    assert got == set(ranked[:quota])


def test_approximate_balancing_stays_near_the_positive_count(spark):
    rng = random.Random(11)
    rows = [(D2, sku, rng.choice([None, None, None, 1])) for sku in range(4000)]
    got = _labels(dataset.approx_balanced_sample(_features(spark, rows), seed=5))
    positives = sum(1 for _, _, v in rows if v)
    kept = sum(1 for _, _, v in got if v is None)
    assert abs(kept - positives) <= 3 * positives ** 0.5


def test_exact_medians_match_statistics_median(spark):
    rng = random.Random(5)
    big = [float(rng.randint(0, 5000)) for _ in range(150_000)]
    values = {"a": [1.0, 2.0, 3.0, 10.0], "b": [7.0], "c": big, "d": [2.0] * 999 + [1.0]}
    n = max(len(v) for v in values.values())
    rows = [tuple(values[c][i] if i < len(values[c]) else None for c in "abcd") + (None,) for i in range(n)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    got = {r.column_name: (r.median, r.n) for r in stats.exact_medians(frame, list("abcde")).collect()}
    for c, v in values.items():
        assert got[c] == (statistics.median(v), len(v))
    assert got["e"] == (None, 0)


def test_modes_break_ties_by_smallest_value(spark):
    frame = spark.createDataFrame([("b", "x"), ("a", None), ("b", "y"), ("a", "y"), (None, None)],
                                  "t string, u string")
    got = {r.column_name: r.mode for r in stats.modes(frame, ["t", "u"]).collect()}
    assert got == {"t": "a", "u": "y"}


def test_imputation_fills_from_the_frame_and_zeroes_the_label(spark):
    frame = spark.createDataFrame(
        [(D1, 1, None, 1, "b"), (D1, 2, 3, 2, "a"), (D1, 3, 1, 3, "b"), (D1, 4, None, 10, "a"),
         (D1, 5, 2, None, None)],
        "snapshot_date date, sku bigint, sales bigint, x bigint, t string")
    filled, values = dataset.impute(frame)
    got = {r.sku: (r.sales, r.x, r.t) for r in filled.collect()}
    assert values["x"] == 2.5 and values["t"] == "a"
    assert got[1] == (0, 1.0, "b") and got[5] == (2, 2.5, "a")


def test_split_rejects_a_training_day_equal_to_the_test_day(spark):
    frame = _features(spark, [(D1, 1, 1)])
    with pytest.raises(ValueError):
        dataset.train_test_split(frame, D1, training_days=[D1, D2])
    assert dataset.train_test_split(frame, D1).collect()[0].split == "test"


def test_balance_weights_restore_each_days_missing_label_count(spark):
    rows = [(D1, s, None) for s in range(10)] + [(D1, 10, 2), (D1, 11, 0), (D1, 12, 1)]
    rows += [(D2, s, None) for s in range(20, 23)] + [(D2, 30, 4)]
    population = _features(spark, rows)
    sample = dataset.balanced_sample(population, seed=5)
    weighted = dataset.balance_weights(population, sample).collect()
    assert len(weighted) == sample.count()
    for day, missing in ((D1, 10), (D2, 3)):
        drawn = [r for r in weighted if r.snapshot_date == day and r.sales is None]
        assert sum(r.sample_weight for r in drawn) == pytest.approx(missing)
        assert all(r.sample_weight == 1.0 for r in weighted if r.snapshot_date == day and r.sales is not None)


def test_balance_weights_never_overwrite_a_feature(spark):
    frame = _features(spark, [(D1, 1, None), (D1, 2, 3)]).withColumnRenamed("price", "sample_weight")
    with pytest.raises(ValueError):
        dataset.balance_weights(frame, frame)
