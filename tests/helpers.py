"""Small hand-made inputs for operator tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from demandlab.sources import schemas
from demandlab.sources.tables import FrameInputs


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def pct(value) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def product(item_id, sku, brand_id=1, type_id=1, enabled=True, free_qty=5, size=(1.0, 2.0, 3.0, 4.0, 5.0)):
    return (item_id, sku, brand_id, type_id, enabled, free_qty, *size)


def frames(spark, **tables):
    """FrameInputs from lists of tuples in each table's declared column order."""
    built = {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in tables.items()}
    built.setdefault("brands", spark.createDataFrame([(1, "Brand")], schemas.BRANDS))
    built.setdefault("product_types", spark.createDataFrame([(1, "Type")], schemas.PRODUCT_TYPES))
    return FrameInputs(spark, built)
