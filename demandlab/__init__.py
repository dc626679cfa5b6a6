"""Retail demand forecasting and price analysis on Spark.

The library turns catalogue, order, price-history, competitor and clickstream
tables into daily per-product feature rows, balanced and imputed training
sets, an MLlib demand model, and demand and profit curves over a price grid.
Every step is a DataFrame transformation, so Spark plans, partitions and
retries the work.
"""

from demandlab.config import RunConfig

__all__ = ["RunConfig"]
