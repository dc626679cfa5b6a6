"""DuckDB SQL stating what the deterministic model jobs return (naive forecast, input frame)."""

from demandlab.operators.model import PREDICTORS
from demandlab.plans.features_sql import HISTORY, with_features

MODEL_INPUT_FRAME_SQL = f"""{with_features()}
SELECT snapshot_date, sku, CAST(coalesce(sales, 0) AS DOUBLE) AS label,
       CAST((SELECT {" + ".join(f"(CASE WHEN count({p}) > 0 THEN 1 ELSE 0 END)" for p in PREDICTORS)}
             FROM features) AS INTEGER) AS predictor_count
FROM features"""

_NAIVE = """SELECT sku, CAST(coalesce(sales, 0) AS DOUBLE) AS label,
       CAST(coalesce(sales_n, 0) AS DOUBLE) AS prediction FROM features"""

SEGMENT_MAE_SQL = f"""{with_features()},
scored AS ({_NAIVE})
SELECT segment, count(*) AS n, avg(abs(label - prediction)) AS mae
FROM (SELECT *, CASE WHEN label = 0 THEN 'zero' WHEN label > 0 THEN 'positive' END AS segment FROM scored) s
WHERE segment IS NOT NULL GROUP BY segment"""

SKU_MAE_SQL = f"""{with_features(HISTORY)},
scored AS ({_NAIVE})
SELECT sku, count(*) AS n, avg(abs(label - prediction)) AS mae FROM scored GROUP BY sku"""
