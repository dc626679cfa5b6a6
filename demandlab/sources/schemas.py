"""Declared schemas of the nine raw inputs.

Inputs are always read with these schemas, never inferred, so a changed file
fails loudly instead of silently changing types. Money is decimal(19,4),
percents decimal(5,2), and times zone-less timestamps.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
PERCENT = T.DecimalType(5, 2)


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


PRODUCTS = _fields(
    ("item_id", T.LongType()),
    ("sku", T.LongType()),
    ("brand_id", T.LongType()),
    ("type_id", T.LongType()),
    ("enabled_for_sale", T.BooleanType()),
    ("free_qty", T.LongType()),
    ("width", T.DoubleType()),
    ("height", T.DoubleType()),
    ("depth", T.DoubleType()),
    ("weight", T.DoubleType()),
    ("volume_liter", T.DoubleType()),
)

BRANDS = _fields(("brand_id", T.LongType()), ("brand_name", T.StringType()))

PRODUCT_TYPES = _fields(("type_id", T.LongType()), ("type_name", T.StringType()))

PRICE_TARGETS = _fields(("sku", T.LongType()))

ORDER_EVENTS = _fields(
    ("event_id", T.LongType()),
    ("item_id", T.LongType()),
    ("event_ts", T.TimestampNTZType()),
    ("action_type_id", T.LongType()),
    ("qty", T.LongType()),
    ("loaded_at", T.TimestampNTZType()),
)

PRICE_CHANGES = _fields(
    ("item_id", T.LongType()),
    ("moment", T.TimestampNTZType()),
    ("price", MONEY),
    ("base_price", MONEY),
    ("special_price", MONEY),
    ("discount_on_special", PERCENT),
    ("item_discount", PERCENT),
    ("virtual_discount", PERCENT),
)

COMPETITOR_QUOTES = _fields(
    ("item_id", T.LongType()),
    ("competitor_id", T.LongType()),
    ("price_ts", T.TimestampNTZType()),
    ("price", MONEY),
)

NAV_CATEGORIES = _fields(("sku", T.LongType()), ("category_id", T.LongType()))

SITE_EVENTS = _fields(
    ("event_id", T.LongType()),
    ("event_time", T.TimestampNTZType()),
    ("event_date", T.DateType()),
    ("page_view_id", T.LongType()),
    ("action_type", T.StringType()),
    ("object_key", T.StringType()),
)

TABLES = {
    "products": PRODUCTS,
    "brands": BRANDS,
    "product_types": PRODUCT_TYPES,
    "price_targets": PRICE_TARGETS,
    "order_events": ORDER_EVENTS,
    "price_changes": PRICE_CHANGES,
    "competitor_quotes": COMPETITOR_QUOTES,
    "nav_categories": NAV_CATEGORIES,
    "site_events": SITE_EVENTS,
}

# Stored quotes of rivals below our price of their moment.
UNDERCUT_ALERTS = _fields(
    ("item_id", T.LongType()),
    ("competitor_id", T.LongType()),
    ("price_ts", T.TimestampNTZType()),
    ("rival_price", T.DoubleType()),
    ("our_price", T.DoubleType()),
    ("undercut_pct", T.DoubleType()),
    ("quote_date", T.DateType()),
)

# Stored periods of prices; ``ends`` is the month of valid_to, or "open".
PRICE_PERIODS = _fields(
    ("item_id", T.LongType()),
    ("valid_from", T.TimestampNTZType()),
    ("valid_to", T.TimestampNTZType()),
    ("start_price", MONEY),
    ("web_price", T.DecimalType(38, 6)),
    ("base_price", MONEY),
    ("ends", T.StringType()),
)

# Column list and types of the wide feature table, in output order.
FEATURE_COLUMNS = [
    ("snapshot_date", T.DateType()),
    ("sku", T.LongType()),
    ("sales", T.LongType()),
    ("sales_n", T.LongType()),
    ("sales_2n", T.LongType()),
    ("sales_3n", T.LongType()),
    ("sales_4n", T.LongType()),
    ("base_price", T.DoubleType()),
    ("web_price", T.DoubleType()),
    ("start_price", T.DoubleType()),
    ("width", T.DoubleType()),
    ("height", T.DoubleType()),
    ("depth", T.DoubleType()),
    ("weight", T.DoubleType()),
    ("volume_liter", T.DoubleType()),
    ("day_of_week", T.IntegerType()),
    ("competitor_qty", T.LongType()),
    ("min_competitor_price", T.DoubleType()),
    ("avg_competitor_price", T.DoubleType()),
    ("max_competitor_price", T.DoubleType()),
    ("category_peer_qty", T.LongType()),
    ("views_qty", T.LongType()),
    ("cart_qty", T.LongType()),
]

FEATURE_SCHEMA = _fields(*FEATURE_COLUMNS)
FEATURE_NAMES = [name for name, _ in FEATURE_COLUMNS]
