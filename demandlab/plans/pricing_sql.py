"""DuckDB SQL stating what the grid, stand-in profit curve and optimal price return."""

from demandlab.plans.features_sql import SCORING_ITEMS, with_features

GRID = f"""{with_features((1,), SCORING_ITEMS)},
grid AS (
  SELECT f.sku, CAST(g.i AS INTEGER) AS uplift_pct,
         f.web_price * (1.0 + CAST(g.i AS DOUBLE) / 100.0) AS web_price, f.base_price, f.sales_4n
  FROM features f CROSS JOIN range(0, 101) g(i)
  WHERE f.web_price IS NOT NULL AND f.base_price IS NOT NULL),
curve AS (
  SELECT sku, uplift_pct, web_price, base_price,
         CAST(floor((coalesce(CAST(sales_4n AS DOUBLE), 0.0) + 0.5) / (1.0 + uplift_pct / 100.0)) AS BIGINT)
           AS predicted_sales
  FROM grid)"""

PRICE_SWEEP_GRID_SQL = f"{GRID}\nSELECT sku, uplift_pct, web_price, base_price FROM grid"

PROFIT_CURVE_SQL = f"""{GRID}
SELECT sku, uplift_pct, web_price, predicted_sales, predicted_sales * (web_price - base_price) AS profit
FROM curve"""

OPTIMAL_PRICE_SQL = f"""{GRID},
valued AS (SELECT *, predicted_sales * (web_price - base_price) AS profit FROM curve)
SELECT sku, uplift_pct, web_price, predicted_sales, profit, uplift_pct = 100 AS at_grid_edge
FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY profit DESC, uplift_pct) AS rk FROM valued) v
WHERE rk = 1"""
