"""Default parameters of the pipeline. Every operator takes these as arguments."""

# Base of product page URLs: <base><url_key>-p<id>.html
DEFAULT_BASE_URL = "https://shop.example.test/"

# The marketplace's local time zone (UTC+7); partition labels use local time.
LOCAL_ZONE = "+07:00"
LOCAL_OFFSET_HOURS = 7

# Collection runs are labelled by the local hour rounded down to this step.
RUN_HOUR_STEP = 6

# Badge code that marks authentic goods.
AUTHENTIC_BADGE = "authentic_brand"

# Product attributes whose change opens a new history version.
TRACKED_COLUMNS = (
    "name",
    "brand_id",
    "brand_name",
    "seller_id",
    "seller_name",
    "category_id",
    "is_authentic",
    "thumbnail_url",
    "url",
    "url_key",
)

# Columns of one product-attribute state (the snapshot source).
STATE_COLUMNS = (
    "product_id",
    "sku",
    "name",
    "url_key",
    "url",
    "brand_id",
    "brand_name",
    "seller_id",
    "seller_name",
    "category_id",
    "category_name",
    "is_authentic",
    "thumbnail_url",
)

HISTORY_META_COLUMNS = ("scd_id", "updated_at", "valid_from_ts", "valid_to_ts")
HISTORY_COLUMNS = STATE_COLUMNS + HISTORY_META_COLUMNS

# Calendar of the date dimension, inclusive.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2035-12-31"

# Raw gate thresholds: at least this many lines, at most this many empty categories.
GATE_MIN_ROWS = 5000
GATE_MAX_EMPTY_CATEGORIES = 3

# Accepted inventory states.
INVENTORY_STATES = ("available", "out_of_stock")

# Text layout of timestamps inside version ids.
VERSION_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Open-ended versions may carry this instant instead of NULL.
FAR_FUTURE = "9999-12-31 00:00:00"
