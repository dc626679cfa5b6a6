"""Effective site price of a price-log row.

The applicable percent is the item discount when it is above zero, else the
virtual discount, else zero (a NULL counts as absent). A positive special
price is discounted only through its switch column (a NULL switch gives a
NULL price); otherwise the list price is discounted. Arithmetic stays in
decimals and is cast to double at the end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def discount_percent(item_discount: Column, virtual_discount: Column) -> Column:
    return (F.when(F.coalesce(item_discount, F.lit(0)) > 0, item_discount)
            .otherwise(F.coalesce(virtual_discount, F.lit(0))))


def web_price(price: Column, special_price: Column, discount_on_special: Column,
              item_discount: Column, virtual_discount: Column) -> Column:
    pct = discount_percent(item_discount, virtual_discount) * F.lit(0.01).cast("decimal(3,2)")
    on_special = special_price - discount_on_special * special_price * pct
    on_list = price - price * pct
    return F.when(special_price > 0, on_special).otherwise(on_list)
