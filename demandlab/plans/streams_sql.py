"""DuckDB SQL stating the final tables of the streaming jobs (equal to batch results)."""

from demandlab.plans.features_sql import CLICK_FEATURES_SQL, PRICE_LOG, SALE_CODE

SALES_LABEL_STREAM_SQL = f"""
SELECT item_id, CAST(event_ts AS DATE) AS event_date, sum(qty) AS units, count(*) AS events
FROM (SELECT DISTINCT event_id, item_id, event_ts, qty FROM order_events WHERE action_type_id = {SALE_CODE}) s
GROUP BY item_id, CAST(event_ts AS DATE)"""

PRICE_LOG_STREAM_LATEST_SQL = f"""WITH {PRICE_LOG}
SELECT item_id, moment, CAST(start_price AS DOUBLE) AS start_price, CAST(base_price AS DOUBLE) AS base_price,
       CAST(web_price AS DOUBLE) AS web_price
FROM (SELECT p.*, row_number() OVER (PARTITION BY p.item_id
              ORDER BY p.moment DESC, p.start_price DESC NULLS LAST, p.web_price DESC NULLS LAST,
                       p.base_price DESC NULLS LAST) AS rn
      FROM price_log p WHERE p.moment <= TIMESTAMP '2027-01-01 00:00:00') x
WHERE rn = 1"""

COMPETITOR_QUOTES_STREAM_DAILY_SQL = """
SELECT item_id, CAST(price_ts AS DATE) AS quote_date, count(price) AS competitor_qty,
       CAST(min(price) AS DOUBLE) AS min_price, CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price,
       CAST(max(price) AS DOUBLE) AS max_price
FROM competitor_quotes GROUP BY item_id, CAST(price_ts AS DATE)"""

CLICK_FEATURES_STREAM_SQL = CLICK_FEATURES_SQL

UNDERCUT_ALERTS_STREAM_SQL = f"""WITH {PRICE_LOG},
quotes AS (
  SELECT item_id, competitor_id, price_ts, CAST(min(price) AS DOUBLE) AS rival_price
  FROM competitor_quotes WHERE price IS NOT NULL GROUP BY item_id, competitor_id, price_ts),
judged AS (
  SELECT q.*, CAST(p.web_price AS DOUBLE) AS our_price,
         row_number() OVER (PARTITION BY q.item_id, q.competitor_id, q.price_ts
                            ORDER BY p.moment DESC, p.start_price DESC NULLS LAST, p.web_price DESC NULLS LAST) AS rn
  FROM quotes q JOIN price_log p ON p.item_id = q.item_id AND p.moment <= q.price_ts)
SELECT item_id, competitor_id, price_ts, rival_price, our_price, 100 * (our_price - rival_price) / our_price AS undercut_pct
FROM judged WHERE rn = 1 AND our_price > 0 AND our_price - rival_price > 0.00005"""
