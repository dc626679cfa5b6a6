"""Run parameters shared by all jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Order-log action code of a completed sale.
SALE_CODE = 52000000011

# Clickstream action types that add a product to the cart.
CART_ACTIONS = ("to_cart", "increment")

# Default run date of the jobs: the snapshot day D = run_date - d.
DEFAULT_RUN_DATE = dt.date(2027, 1, 1)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run.

    run_date is T, the day the job runs; a day offset d gives the snapshot day
    D = T - d. n is the trailing-window unit in days, sale_code the order-log
    action that counts as a sale, and seed drives every sampled choice.
    Training rows are dealt into at least fit_partitions parts for a fit, and
    into more of fit_rows each where there are many. The number depends on the
    rows alone, so with the same seed a model comes out the same on any cluster.
    """

    run_date: dt.date = DEFAULT_RUN_DATE
    n: int = 1
    sale_code: int = SALE_CODE
    seed: int = 42
    fit_partitions: int = 8
    fit_rows: int = 250_000

    def snapshot(self, offset: int) -> dt.date:
        return self.run_date - dt.timedelta(days=offset)

    def snapshots(self, offsets) -> list[dt.date]:
        days = sorted({self.snapshot(int(d)) for d in offsets})
        if not days:
            raise ValueError("at least one day offset is needed")
        return days

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)
