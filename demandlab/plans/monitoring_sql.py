"""DuckDB SQL stating what the monitoring jobs without a model return."""

from demandlab.operators.model import PREDICTORS
from demandlab.operators.monitoring import REFERENCES
from demandlab.plans.features_sql import SCORING_ITEMS, SPAN, with_blocks, with_features


def _audit(source: str, target: str) -> str:
    table, column = source.split(".")
    known, key = target.split(".")
    rows = f"SELECT {column} AS k FROM {table}"
    if column == "object_key":
        rows = "SELECT c.sku AS k FROM site_events e LEFT JOIN (SELECT DISTINCT event_id, sku FROM click_keys) c USING (event_id)"
    return f"""SELECT '{source}' AS source, count(*) AS total_rows, count(*) FILTER (WHERE k IS NULL) AS missing_rows,
       count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT {key} FROM {known} WHERE {key} IS NOT NULL)) AS unmatched_rows
FROM ({rows}) x"""


INPUT_REFERENCE_AUDIT_SQL = with_blocks() + "\n" + "\nUNION ALL\n".join(_audit(*x) for x in REFERENCES.items())


def _drift(p: str) -> str:
    shares = ", ".join(f"(SELECT avg(CASE WHEN {p} IS NULL THEN 1.0 ELSE 0.0 END) FROM {x})" for x in ("training", "scoring"))
    upto = lambda x: f"(SELECT count(*) FILTER (WHERE round({p}, 6) <= v) / nullif(count({p}), 0)::DOUBLE FROM {x})"
    return f"""SELECT '{p}', {shares}, (SELECT max(abs({upto('training')} - {upto('scoring')}))
  FROM (SELECT round({p}, 6) AS v FROM training UNION SELECT round({p}, 6) FROM scoring) y WHERE v IS NOT NULL)"""


_TRAINING = f"training AS MATERIALIZED ({with_features(range(2, 9))} SELECT * FROM features)"
_SCORING = f"scoring AS MATERIALIZED ({with_features((1,), SCORING_ITEMS)} SELECT * FROM features)"

PREDICTOR_DRIFT_SQL = f"""WITH {_TRAINING},
{_SCORING}
SELECT * FROM ({chr(10).join(["", *[_drift(p) + " UNION ALL" for p in PREDICTORS[:-1]], _drift(PREDICTORS[-1])])})
d(predictor, training_null_share, scoring_null_share, distance)"""

OBSERVED_PRICE_ELASTICITY_SQL = f"""{with_blocks(SPAN)},
seen AS (
  SELECT p.sku, p.web_price, ln(p.web_price) AS x, ln(1 + greatest(coalesce(l.sales, 0), 0)) AS y
  FROM price_sku p LEFT JOIN label l ON l.snapshot_date = p.snapshot_date AND l.sku = p.sku
  WHERE p.web_price > 0),
centred AS (
  SELECT sku, x - avg(x) OVER (PARTITION BY sku) AS x, y - avg(y) OVER (PARTITION BY sku) AS y,
         min(round(web_price, 4)) OVER (PARTITION BY sku) < max(round(web_price, 4)) OVER (PARTITION BY sku) AS varied
  FROM seen),
types AS (
  SELECT i.sku, p.type_id FROM (SELECT sku, min(item_id) AS item_id FROM items GROUP BY sku) i JOIN products p ON p.item_id = i.item_id)
SELECT type_id, count(*) AS observations, count(DISTINCT sku) FILTER (WHERE varied) AS varied_skus,
       CASE WHEN bool_or(varied) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred JOIN types USING (sku) GROUP BY type_id"""

RIVAL_PRICE_INDEX_SQL = f"""{with_blocks(SPAN)},
theirs AS (
  SELECT d.snapshot_date, i.sku, q.competitor_id, CAST(min(q.price) AS DOUBLE) AS price
  FROM days d
  JOIN competitor_quotes q ON q.price_ts BETWEEN CAST(d.snapshot_date AS TIMESTAMP) AND CAST(d.snapshot_date AS TIMESTAMP) + INTERVAL 1 DAY
  JOIN items i ON i.item_id = q.item_id
  WHERE q.price IS NOT NULL AND q.competitor_id IS NOT NULL
  GROUP BY d.snapshot_date, i.sku, q.competitor_id)
SELECT t.snapshot_date, t.competitor_id, count(*) AS matched_skus,
       count(*) FILTER (WHERE t.price < p.web_price - 0.00005) AS cheaper_skus, 100 * sum(t.price) / sum(p.web_price) AS price_index
FROM theirs t JOIN price_sku p ON p.snapshot_date = t.snapshot_date AND p.sku = t.sku
WHERE p.web_price > 0 GROUP BY t.snapshot_date, t.competitor_id"""

PRICE_CHANGE_EFFECT_SQL = f"""{with_blocks(SPAN)},
types AS (
  SELECT i.sku, p.type_id FROM (SELECT sku, min(item_id) AS item_id FROM items GROUP BY sku) i JOIN products p ON p.item_id = i.item_id),
seen AS (
  SELECT p.snapshot_date AS d, p.sku, p.web_price AS price, p.base_price AS cost, coalesce(l.sales, 0) AS units
  FROM price_sku p LEFT JOIN label l ON l.snapshot_date = p.snapshot_date AND l.sku = p.sku WHERE p.web_price IS NOT NULL),
around AS (
  SELECT a.d, a.sku, a.price, a.cost, max(b.price) FILTER (WHERE b.d = a.d - 1) AS old_price,
         max(b.price) FILTER (WHERE b.d < a.d) - min(b.price) FILTER (WHERE b.d < a.d) AS spread_before,
         max(b.price) FILTER (WHERE b.d >= a.d) - min(b.price) FILTER (WHERE b.d >= a.d) AS spread_after,
         sum(b.units) FILTER (WHERE b.d <= a.d - 2) AS units_before, sum(b.units) FILTER (WHERE b.d >= a.d) AS units_after
  FROM seen a JOIN seen b ON b.sku = a.sku AND b.d BETWEEN a.d - 8 AND a.d + 6
  GROUP BY a.d, a.sku, a.price, a.cost HAVING count(*) = 15),
calm AS (
  SELECT *, abs(price - old_price) > 0.00005 AS changed FROM around JOIN types USING (sku)
  WHERE spread_before <= 0.00005 AND spread_after <= 0.00005),
steady AS (
  SELECT type_id, d, count(*) AS n, sum(units_before) AS b, sum(units_after) AS a FROM calm WHERE NOT changed GROUP BY type_id, d),
effect AS (
  SELECT c.*, coalesce(s.n, 0) AS steady_skus, CASE WHEN s.b > 0 THEN units_before * s.a / s.b::DOUBLE END AS expected_units
  FROM calm c LEFT JOIN steady s ON s.type_id = c.type_id AND s.d = c.d WHERE changed)
SELECT d AS snapshot_date, sku, old_price, price AS new_price, units_before, units_after, steady_skus, expected_units,
       units_after * (price - cost) - expected_units * (old_price - cost) AS profit_gain FROM effect"""
