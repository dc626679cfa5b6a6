"""DuckDB SQL stating what the feature jobs return, for comparison in tests.

Each constant is a complete query over views named after the input tables,
written for the jobs' default parameters: run date 2027-01-01, offset 1
(snapshot day 2026-12-31), window unit 1 day and sale code 52000000011. The
SQL is deliberately plain (range joins, window ranking) and independent of
the Spark plans it checks.
"""

from __future__ import annotations

import datetime as dt

RUN_DATE = dt.date(2027, 1, 1)
SALE_CODE = 52000000011
N = 1


def snapshot_days(offsets) -> list[dt.date]:
    return sorted({RUN_DATE - dt.timedelta(days=d) for d in offsets})


def days_cte(offsets) -> str:
    values = ", ".join(f"(DATE '{d.isoformat()}')" for d in snapshot_days(offsets))
    return f"days AS (SELECT snapshot_date FROM (VALUES {values}) v(snapshot_date))"


TRAINING_ITEMS = """items AS (
  SELECT p.sku, p.item_id, b.brand_name, t.type_name,
         p.width, p.height, p.depth, p.weight, p.volume_liter
  FROM products p
  JOIN brands b ON b.brand_id = p.brand_id
  JOIN product_types t ON t.type_id = p.type_id
  WHERE p.enabled_for_sale AND p.free_qty > 0 AND p.sku IS NOT NULL)"""

SCORING_ITEMS = """items AS (
  SELECT s.sku, p.item_id, b.brand_name, t.type_name,
         p.width, p.height, p.depth, p.weight, p.volume_liter
  FROM (SELECT DISTINCT sku FROM price_targets) s
  LEFT JOIN products p ON p.sku = s.sku
  LEFT JOIN brands b ON b.brand_id = p.brand_id
  LEFT JOIN product_types t ON t.type_id = p.type_id)"""

WEB_PRICE = """CASE WHEN special_price > 0
       THEN special_price - discount_on_special * special_price * pct * 0.01
       ELSE price - price * pct * 0.01 END"""

PRICE_LOG = f"""price_log AS (
  SELECT item_id, moment, price AS start_price, base_price, {WEB_PRICE} AS web_price
  FROM (SELECT *, CASE WHEN coalesce(item_discount, 0) > 0 THEN item_discount
                       ELSE coalesce(virtual_discount, 0) END AS pct
        FROM price_changes) x)"""

CLICK_KEYS = """click_keys AS (
  SELECT event_id, event_date, page_view_id, action_type, TRY_CAST(k AS BIGINT) AS sku
  FROM (SELECT *, trim(object_key, ' ' || chr(9)) AS k FROM site_events) x
  WHERE regexp_full_match(k, '-?[0-9]+') AND TRY_CAST(k AS BIGINT) < 9223372036854775807)"""

CLICKS = """clicks AS (
  SELECT event_date, sku, count(page_view_id) AS views_qty,
         sum(CASE WHEN action_type IN ('to_cart', 'increment') THEN 1 END) AS cart_qty
  FROM (SELECT DISTINCT * FROM click_keys) c
  GROUP BY event_date, sku)"""


def _ts(offset_days: int) -> str:
    base = "CAST(d.snapshot_date AS TIMESTAMP)"
    if offset_days == 0:
        return base
    sign = "+" if offset_days > 0 else "-"
    return f"({base} {sign} INTERVAL {abs(offset_days)} DAY)"


def fact_ctes() -> list[str]:
    """Label, trailing, price, competitor, size, peers and clicks blocks over ``items`` and ``days``."""
    windows = ",\n         ".join(
        f"sum(s.qty) FILTER (WHERE s.event_ts >= {_ts(-(k * N + 1))}) AS {name}"
        for k, name in ((1, "sales_n"), (2, "sales_2n"), (3, "sales_3n"), (4, "sales_4n")))
    return [
        f"""sale_rows AS (
  SELECT DISTINCT e.event_id, i.sku, e.event_ts, e.qty
  FROM order_events e JOIN items i ON i.item_id = e.item_id
  WHERE e.action_type_id = {SALE_CODE})""",
        f"""label AS (
  SELECT d.snapshot_date, s.sku, sum(s.qty) AS sales
  FROM days d JOIN sale_rows s ON s.event_ts BETWEEN {_ts(0)} AND {_ts(1)}
  GROUP BY d.snapshot_date, s.sku)""",
        f"""trail AS (
  SELECT d.snapshot_date, s.sku,
         {windows}
  FROM days d JOIN sale_rows s ON s.event_ts BETWEEN {_ts(-(4 * N + 1))} AND {_ts(-1)}
  GROUP BY d.snapshot_date, s.sku)""",
        PRICE_LOG,
        """price_item AS (
  SELECT * FROM (
    SELECT d.snapshot_date, p.*,
           row_number() OVER (PARTITION BY d.snapshot_date, p.item_id
                              ORDER BY p.moment DESC, p.start_price DESC NULLS LAST,
                                       p.web_price DESC NULLS LAST, p.base_price DESC NULLS LAST) AS rn
    FROM days d JOIN price_log p ON p.moment <= CAST(d.snapshot_date AS TIMESTAMP)) x
  WHERE rn = 1)""",
        """price_sku AS (
  SELECT snapshot_date, sku, CAST(base_price AS DOUBLE) AS base_price,
         CAST(web_price AS DOUBLE) AS web_price, CAST(start_price AS DOUBLE) AS start_price
  FROM (SELECT pi.*, i.sku,
               row_number() OVER (PARTITION BY pi.snapshot_date, i.sku ORDER BY pi.item_id) AS rk
        FROM price_item pi JOIN items i ON i.item_id = pi.item_id) x
  WHERE rk = 1)""",
        f"""comp AS (
  SELECT d.snapshot_date, i.sku, count(q.price) AS competitor_qty,
         CAST(min(q.price) AS DOUBLE) AS min_competitor_price,
         CAST(sum(q.price) AS DOUBLE) / nullif(count(q.price), 0) AS avg_competitor_price,
         CAST(max(q.price) AS DOUBLE) AS max_competitor_price
  FROM days d
  JOIN competitor_quotes q ON q.price_ts BETWEEN {_ts(0)} AND {_ts(1)}
  JOIN items i ON i.item_id = q.item_id
  GROUP BY d.snapshot_date, i.sku)""",
        """size AS (
  SELECT sku, width, height, depth, weight, volume_liter
  FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY item_id) AS rk
        FROM items WHERE item_id IS NOT NULL) x
  WHERE rk = 1)""",
        """members AS (
  SELECT DISTINCT n.sku, n.category_id FROM nav_categories n
  WHERE n.sku IN (SELECT sku FROM items))""",
        """cat_counts AS (SELECT category_id, count(*) AS peer_qty FROM members GROUP BY category_id)""",
        """peers AS (SELECT m.sku, m.category_id, c.peer_qty FROM members m JOIN cat_counts c
          ON c.category_id = m.category_id)""",
        """peer_feature AS (SELECT sku, max(peer_qty) AS category_peer_qty FROM peers
          WHERE sku IN (SELECT sku FROM items WHERE item_id IS NOT NULL) GROUP BY sku)""",
        CLICK_KEYS,
        CLICKS,
    ]


FEATURE_SELECT = """SELECT b.snapshot_date, b.sku, l.sales, t.sales_n, t.sales_2n, t.sales_3n, t.sales_4n,
       p.base_price, p.web_price, p.start_price,
       z.width, z.height, z.depth, z.weight, z.volume_liter,
       CAST(dayofweek(b.snapshot_date) + 1 AS INTEGER) AS day_of_week,
       c.competitor_qty, c.min_competitor_price, c.avg_competitor_price, c.max_competitor_price,
       f.category_peer_qty,
       CASE WHEN b.known THEN k.views_qty END AS views_qty,
       CASE WHEN b.known THEN k.cart_qty END AS cart_qty
FROM (SELECT d.snapshot_date, s.sku, s.known FROM days d
      CROSS JOIN (SELECT sku, bool_or(item_id IS NOT NULL) AS known FROM items GROUP BY sku) s) b
LEFT JOIN label l ON l.snapshot_date = b.snapshot_date AND l.sku = b.sku
LEFT JOIN trail t ON t.snapshot_date = b.snapshot_date AND t.sku = b.sku
LEFT JOIN price_sku p ON p.snapshot_date = b.snapshot_date AND p.sku = b.sku
LEFT JOIN size z ON z.sku = b.sku
LEFT JOIN comp c ON c.snapshot_date = b.snapshot_date AND c.sku = b.sku
LEFT JOIN peer_feature f ON f.sku = b.sku
LEFT JOIN clicks k ON k.event_date = b.snapshot_date AND k.sku = b.sku"""


def with_features(offsets=(1,), items: str = TRAINING_ITEMS) -> str:
    """``WITH`` clause ending in a ``features`` relation, for queries built on the feature table."""
    ctes = [items, days_cte(offsets), *fact_ctes(), f"features AS (\n{FEATURE_SELECT})"]
    return "WITH " + ",\n".join(ctes)


def with_blocks(offsets=(1,), items: str = TRAINING_ITEMS) -> str:
    return "WITH " + ",\n".join([items, days_cte(offsets), *fact_ctes()])


FEATURE_COLUMNS = ("snapshot_date, sku, sales, sales_n, sales_2n, sales_3n, sales_4n, base_price, web_price, "
                   "start_price, width, height, depth, weight, volume_liter, day_of_week, competitor_qty, "
                   "min_competitor_price, avg_competitor_price, max_competitor_price, category_peer_qty, "
                   "views_qty, cart_qty")

SPAN = range(1, 93)
HISTORY = range(1, 9)

SELLABLE_PRODUCTS_SQL = """
SELECT item_id, sku, brand_id, type_id, free_qty FROM products
WHERE enabled_for_sale AND free_qty > 0"""

TRAINING_UNIVERSE_SQL = f"WITH {TRAINING_ITEMS}\nSELECT sku, item_id, brand_name, type_name FROM items"

SCORING_UNIVERSE_SQL = f"WITH {SCORING_ITEMS}\nSELECT sku, item_id, brand_name, type_name FROM items"

CAPPED_UNIVERSE_SQL = f"""WITH {TRAINING_ITEMS}
SELECT sku, item_id, brand_name, type_name FROM items
WHERE sku IN (SELECT DISTINCT sku FROM items ORDER BY sku LIMIT 100)"""

UNIVERSE_BY_DAY_SQL = f"""WITH {TRAINING_ITEMS}, {days_cte(HISTORY)}
SELECT d.snapshot_date, i.sku, i.item_id, i.brand_name, i.type_name FROM days d CROSS JOIN items i"""

SALE_EVENTS_WINDOW_SQL = f"""
SELECT DISTINCT event_id, item_id, event_ts, qty FROM order_events
WHERE action_type_id = {SALE_CODE}
  AND event_ts BETWEEN TIMESTAMP '2026-12-30 00:00:00' AND TIMESTAMP '2026-12-31 00:00:00'"""

UNIVERSE_FACT_MAPPING_SQL = f"""WITH {TRAINING_ITEMS}
SELECT DISTINCT e.event_id, i.sku, e.item_id, e.event_ts, e.action_type_id, e.qty
FROM order_events e JOIN items i ON i.item_id = e.item_id"""

DAILY_SALES_LABEL_SQL = f"{with_blocks()}\nSELECT sku, sales FROM label"

TRAILING_SALES_SQL = f"{with_blocks()}\nSELECT sku, sales_n, sales_2n, sales_3n, sales_4n FROM trail"

SALES_WINDOWS_HISTORY_SQL = f"""{with_blocks(SPAN)}
SELECT coalesce(l.snapshot_date, t.snapshot_date) AS snapshot_date, coalesce(l.sku, t.sku) AS sku,
       l.sales, t.sales_n, t.sales_2n, t.sales_3n, t.sales_4n
FROM label l FULL OUTER JOIN trail t ON t.snapshot_date = l.snapshot_date AND t.sku = l.sku"""

HALF_OPEN_WINDOW_FEATURES_SQL = f"""WITH {TRAINING_ITEMS},
sale_rows AS (
  SELECT DISTINCT e.event_id, i.sku, e.event_ts, e.qty
  FROM order_events e JOIN items i ON i.item_id = e.item_id
  WHERE e.action_type_id = {SALE_CODE})
SELECT sku,
       sum(qty) FILTER (WHERE event_ts >= TIMESTAMP '2026-12-31 00:00:00') AS sales,
       sum(qty) FILTER (WHERE event_ts >= TIMESTAMP '2026-12-30 00:00:00'
                          AND event_ts < TIMESTAMP '2026-12-31 00:00:00') AS sales_n,
       sum(qty) FILTER (WHERE event_ts >= TIMESTAMP '2026-12-29 00:00:00'
                          AND event_ts < TIMESTAMP '2026-12-31 00:00:00') AS sales_2n,
       sum(qty) FILTER (WHERE event_ts >= TIMESTAMP '2026-12-28 00:00:00'
                          AND event_ts < TIMESTAMP '2026-12-31 00:00:00') AS sales_3n,
       sum(qty) FILTER (WHERE event_ts < TIMESTAMP '2026-12-31 00:00:00') AS sales_4n
FROM sale_rows
WHERE event_ts >= TIMESTAMP '2026-12-27 00:00:00' AND event_ts < TIMESTAMP '2027-01-01 00:00:00'
GROUP BY sku"""

WEB_PRICE_ROWS_SQL = f"""WITH {PRICE_LOG}
SELECT item_id, moment, CAST(start_price AS DOUBLE) AS start_price, CAST(base_price AS DOUBLE) AS base_price,
       CAST(web_price AS DOUBLE) AS web_price FROM price_log"""

LATEST_PRICE_PER_ITEM_SQL = f"""WITH {days_cte((1,))}, {PRICE_LOG}
SELECT item_id, moment, CAST(start_price AS DOUBLE) AS start_price, CAST(base_price AS DOUBLE) AS base_price,
       CAST(web_price AS DOUBLE) AS web_price
FROM (SELECT p.*, row_number() OVER (PARTITION BY p.item_id
              ORDER BY p.moment DESC, p.start_price DESC NULLS LAST, p.web_price DESC NULLS LAST,
                       p.base_price DESC NULLS LAST) AS rn
      FROM price_log p WHERE p.moment <= TIMESTAMP '2026-12-31 00:00:00') x
WHERE rn = 1"""

PRICE_AS_OF_SQL = f"{with_blocks()}\nSELECT sku, base_price, web_price, start_price FROM price_sku"

PRICE_AS_OF_HISTORY_SQL = (f"{with_blocks(SPAN)}\n"
                           "SELECT snapshot_date, sku, base_price, web_price, start_price FROM price_sku")

AVG_DISCOUNT_SQL = f"""{with_blocks(range(2, 9))}
SELECT sku, avg(CASE WHEN start_price <> 0 THEN 100.0 * (1.0 - web_price / start_price) END) AS avg_discount_n
FROM price_sku GROUP BY sku
HAVING avg(CASE WHEN start_price <> 0 THEN 100.0 * (1.0 - web_price / start_price) END) IS NOT NULL"""

COMPETITOR_PRICE_STATS_SQL = (f"{with_blocks()}\nSELECT sku, competitor_qty, min_competitor_price, "
                              "avg_competitor_price, max_competitor_price FROM comp")

COMPETITOR_STATS_HISTORY_SQL = (f"{with_blocks(SPAN)}\nSELECT snapshot_date, sku, competitor_qty, "
                                "min_competitor_price, avg_competitor_price, max_competitor_price FROM comp")

ITEM_SIZE_BLOCK_SQL = f"{with_blocks()}\nSELECT sku, width, height, depth, weight, volume_liter FROM size"

DAY_OF_WEEK_BLOCK_SQL = f"""WITH {TRAINING_ITEMS}
SELECT DISTINCT sku, CAST(dayofweek(DATE '2026-12-31') + 1 AS INTEGER) AS day_of_week FROM items"""

CATEGORY_UNIVERSE_COUNTS_SQL = f"{with_blocks()}\nSELECT category_id, peer_qty FROM cat_counts"

CATEGORY_PEERS_SQL = f"{with_blocks()}\nSELECT sku, category_id, peer_qty FROM peers"

CLICK_DAY_SCAN_SQL = """
SELECT event_id, event_time, event_date, page_view_id, action_type, object_key FROM site_events
WHERE event_date = DATE '2026-12-31'"""

CLICK_KEY_CLEANING_SQL = f"WITH {CLICK_KEYS}\nSELECT event_id, event_date, page_view_id, action_type, sku FROM click_keys"

CART_EVENTS_SQL = """
SELECT event_id, event_date, page_view_id, object_key FROM site_events
WHERE action_type IN ('to_cart', 'increment')"""

VIEWS_PER_SKU_SQL = f"""WITH {CLICK_KEYS}, {CLICKS}
SELECT sku, views_qty FROM clicks WHERE event_date = DATE '2026-12-31'"""

CART_ADDS_PER_SKU_SQL = f"""WITH {CLICK_KEYS}, {CLICKS}
SELECT sku, cart_qty FROM clicks WHERE event_date = DATE '2026-12-31' AND cart_qty IS NOT NULL"""

CLICK_FEATURES_SQL = f"WITH {CLICK_KEYS}, {CLICKS}\nSELECT event_date, sku, views_qty, cart_qty FROM clicks"

WAREHOUSE_FEATURE_ASSEMBLY_SQL = f"""{with_features()}
SELECT snapshot_date, sku, sales, sales_n, sales_2n, sales_3n, sales_4n, base_price, web_price, start_price,
       width, height, depth, weight, volume_liter, day_of_week, competitor_qty, min_competitor_price,
       avg_competitor_price, max_competitor_price, category_peer_qty FROM features"""

DAILY_TRAINING_FEATURES_SQL = f"{with_features()}\nSELECT {FEATURE_COLUMNS} FROM features"

FEATURE_HISTORY_BUILD_SQL = f"{with_features(HISTORY)}\nSELECT {FEATURE_COLUMNS} FROM features"

SCORING_FEATURES_SQL = f"{with_features((1,), SCORING_ITEMS)}\nSELECT {FEATURE_COLUMNS} FROM features"

FEATURE_SUBSET_SQL = (f"{with_features()}\nSELECT snapshot_date, sku, sales, base_price, web_price, "
                      "start_price, views_qty, cart_qty FROM features")
