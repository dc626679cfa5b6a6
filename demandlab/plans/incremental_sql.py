"""DuckDB SQL stating what the ingest, stale-day and price-period jobs return."""

from demandlab.plans.features_sql import PRICE_LOG, SALE_CODE

ORDER_EVENTS_INGEST_SQL = """
SELECT DISTINCT event_id, item_id, event_ts, CAST(event_ts AS DATE) AS event_date, action_type_id, qty, loaded_at
FROM order_events WHERE qty IS NOT NULL"""

LATE_EVENT_RECOMPUTE_DAYS_SQL = f"""
WITH sales AS (
  SELECT DISTINCT event_id, event_ts, loaded_at FROM order_events WHERE action_type_id = {SALE_CODE}),
span AS (SELECT min(CAST(event_ts AS DATE)) AS lo, max(CAST(event_ts AS DATE)) AS hi FROM order_events),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
         AS snapshot_date FROM span)
SELECT d.snapshot_date, count(DISTINCT s.event_id) AS late_events, max(s.loaded_at) AS latest_load
FROM days d JOIN sales s
  ON (s.event_ts BETWEEN CAST(d.snapshot_date AS TIMESTAMP)
                     AND CAST(d.snapshot_date AS TIMESTAMP) + INTERVAL 1 DAY
      OR s.event_ts BETWEEN CAST(d.snapshot_date AS TIMESTAMP) - INTERVAL 5 DAY
                        AND CAST(d.snapshot_date AS TIMESTAMP) - INTERVAL 1 DAY)
 AND s.loaded_at > CAST(d.snapshot_date AS TIMESTAMP) + INTERVAL 30 HOUR
GROUP BY d.snapshot_date"""


PRICE_VALIDITY_HISTORY_SQL = f"""WITH {PRICE_LOG}
SELECT item_id, moment AS valid_from, lead(moment) OVER (PARTITION BY item_id ORDER BY moment) AS valid_to,
       CAST(start_price AS DOUBLE) AS start_price, CAST(base_price AS DOUBLE) AS base_price, CAST(web_price AS DOUBLE) AS web_price
FROM (SELECT p.*, row_number() OVER (PARTITION BY p.item_id, p.moment
              ORDER BY p.start_price DESC NULLS LAST, p.web_price DESC NULLS LAST, p.base_price DESC NULLS LAST) AS rn
      FROM price_log p) x
WHERE rn = 1"""
