"""The price plan against all choices on small made-up curves."""

import itertools
import random

import numpy as np
import pytest

from demandlab.operators.price_plan import volume_safe_plan


@pytest.mark.parametrize("seed,share", [(1, 0.05), (2, 0.2), (3, 0.0), (4, 1.0)])
def test_plan_is_near_the_best_choice_and_no_single_change_improves_it(spark, seed, share):
    rnd = random.Random(seed)
    curves = {sku: [(k, 10.0 + k, units, float(units * rnd.randrange(1, 9))) for k, units in enumerate(sorted((rnd.randrange(12) for _ in range(5)), reverse=True))]
              for sku in range(6)}
    rows = [(sku, *x) for sku, curve in curves.items() for x in curve]
    found = volume_safe_plan(spark.createDataFrame(rows, "sku long, uplift_pct int, web_price double, predicted_sales long, profit double"), share).collect()
    plan = {r.sku: tuple(r)[1:] for r in found}
    assert len(found) == 6 and all(plan[sku] in curve for sku, curve in curves.items())
    today = sum(curve[0][2] for curve in curves.values())
    least = today - share * today - 1e-6
    units, profit = (sum(x[k] for x in plan.values()) for k in (2, 3))
    assert units >= least
    for sku, curve in curves.items():
        assert all(x[3] <= plan[sku][3] or units - plan[sku][2] + x[2] < least for x in curve)
    best = max(sum(x[3] for x in choice) for choice in itertools.product(*curves.values()) if sum(x[2] for x in choice) >= least)

    def largest_step(curve):
        """The greatest profit difference between efficient scenarios that are next to each other."""
        efficient = {x[2:] for r in [k / 50 for k in range(2000)] + [1e6] for x in curve if x[3] + r * x[2] >= max(y[3] + r * y[2] for y in curve) - 1e-9}
        ordered = sorted(efficient)
        return max((abs(a[1] - b[1]) for a, b in itertools.pairwise(ordered)), default=0)
    assert best >= profit >= best - max(map(largest_step, curves.values()))


def test_no_rows_and_sales_below_zero(spark):
    schema = "sku long, uplift_pct int, web_price double, predicted_sales long, profit double"
    assert volume_safe_plan(spark.createDataFrame([], schema)).count() == 0
    row, = volume_safe_plan(spark.createDataFrame([(1, 0, 1.0, -2, -2.0), (1, 1, 2.0, -3, 5.0)], schema)).collect()
    assert row.uplift_pct == 0
