"""DuckDB SQL stating what the data-set jobs return (default parameters, seed 42)."""

from demandlab.plans.features_sql import FEATURE_COLUMNS, HISTORY, with_features

TRAINING = range(2, 9)
NUMERIC = ["sales", "sales_n", "sales_2n", "sales_3n", "sales_4n", "base_price", "web_price", "start_price",
           "width", "height", "depth", "weight", "volume_liter", "day_of_week", "competitor_qty",
           "min_competitor_price", "avg_competitor_price", "max_competitor_price", "category_peer_qty",
           "views_qty", "cart_qty"]

LABEL_SEGMENTS_SQL = f"""{with_features(HISTORY)}
SELECT snapshot_date, sku, sales,
       CASE WHEN sales IS NULL THEN 'missing' WHEN sales > 0 THEN 'positive' ELSE 'nonpositive' END AS segment
FROM features"""

# Missing-label rows ranked by md5('42:<date>:<sku>'), then sku; the first min(P, M) of a day are drawn.
BALANCED_ROWS = """counts AS (
  SELECT snapshot_date, sum(CASE WHEN sales > 0 THEN 1 ELSE 0 END) AS p,
         sum(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS m
  FROM features GROUP BY snapshot_date),
ranked AS (
  SELECT f.*, row_number() OVER (
           PARTITION BY f.snapshot_date
           ORDER BY md5(concat_ws(':', '42', CAST(f.snapshot_date AS VARCHAR), CAST(f.sku AS VARCHAR))), f.sku) AS rk
  FROM features f WHERE f.sales IS NULL),
balanced AS (
  SELECT * EXCLUDE (rk) FROM ranked r
  WHERE r.rk <= (SELECT least(c.p, c.m) FROM counts c WHERE c.snapshot_date = r.snapshot_date)
  UNION ALL
  SELECT * FROM features WHERE sales > 0)"""

BALANCED_SAMPLE_SQL = f"""{with_features(TRAINING)},
{BALANCED_ROWS}
SELECT snapshot_date, sku, sales, sales_n, sales_4n, web_price FROM balanced"""

TRAINING_WEIGHTS_SQL = f"""{with_features(TRAINING)},
{BALANCED_ROWS},
drawn AS (SELECT snapshot_date, count(*) AS k FROM balanced WHERE sales IS NULL GROUP BY snapshot_date)
SELECT b.snapshot_date, b.sku, b.sales,
       CASE WHEN b.sales IS NULL THEN CAST(c.m AS DOUBLE) / d.k ELSE 1.0 END AS sample_weight
FROM balanced b JOIN counts c USING (snapshot_date) LEFT JOIN drawn d USING (snapshot_date)"""

LABEL_FILL_SQL = f"{with_features()}\nSELECT snapshot_date, sku, coalesce(sales, 0) AS sales FROM features"

COLUMN_MEDIANS_SQL = with_features() + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, median(CAST({c} AS DOUBLE)) AS median FROM features" for c in NUMERIC)

COLUMN_MODES_SQL = with_features() + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT {c} FROM items WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS mode"""
    for c in ("brand_name", "type_name"))

_IMPUTED = ["sales_n", "sales_4n", "web_price", "weight", "competitor_qty", "views_qty", "cart_qty"]

IMPUTED_FEATURES_SQL = f"""{with_features()},
med AS (SELECT {", ".join(f"median(CAST({c} AS DOUBLE)) AS {c}" for c in _IMPUTED)} FROM features)
SELECT f.snapshot_date, f.sku, coalesce(f.sales, 0) AS sales,
       {", ".join(f"coalesce(CAST(f.{c} AS DOUBLE), med.{c}) AS {c}" for c in _IMPUTED)}
FROM features f CROSS JOIN med"""

TRAIN_TEST_SPLIT_SQL = f"""{with_features(HISTORY)}
SELECT snapshot_date, sku, CASE WHEN snapshot_date = DATE '2026-12-31' THEN 'test' ELSE 'train' END AS split
FROM features"""

MODEL_DATASETS_BUILD_SQL = f"""{with_features(range(1, 9))},
test AS (SELECT * FROM features WHERE snapshot_date = DATE '2026-12-31'),
train_features AS (SELECT * FROM features WHERE snapshot_date < DATE '2026-12-31'),
{BALANCED_ROWS.replace("FROM features", "FROM train_features")}
SELECT 'train' AS split, {FEATURE_COLUMNS} FROM balanced
UNION ALL
SELECT 'test' AS split, {FEATURE_COLUMNS} FROM test"""

TRAIN_TEST_CSV_EXPORT_SQL = f"{with_features()}\nSELECT {FEATURE_COLUMNS} FROM features"
