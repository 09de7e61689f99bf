"""Schemas of the raw, cleaned, typed and derived relations."""

from pyspark.sql import types as T

QUANTITY_SOLD = T.StructType(
    [T.StructField("text", T.StringType()), T.StructField("value", T.LongType())]
)

BADGE = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("text", T.StringType())]
)

AMPLITUDE = T.StructType(
    [
        T.StructField("is_authentic", T.IntegerType()),
        T.StructField("primary_category_name", T.StringType()),
        T.StructField("category_l1_name", T.StringType()),
        T.StructField("category_l2_name", T.StringType()),
        T.StructField("seller_type", T.StringType()),
    ]
)

IMPRESSION = T.StructType([T.StructField("amplitude", AMPLITUDE)])

# The 21 fields of one raw listing item; anything else in a JSON line is ignored.
RAW_LISTING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url_key", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("list_price", T.LongType()),
        T.StructField("original_price", T.LongType()),
        T.StructField("discount", T.LongType()),
        T.StructField("discount_rate", T.IntegerType()),
        T.StructField("rating_average", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("quantity_sold", QUANTITY_SOLD),
        T.StructField("seller_id", T.LongType()),
        T.StructField("inventory_status", T.StringType()),
        T.StructField("thumbnail_url", T.StringType()),
        T.StructField("badges_new", T.ArrayType(BADGE)),
        T.StructField("visible_impression_info", IMPRESSION),
        T.StructField("_category_id", T.LongType()),
        T.StructField("_page", T.IntegerType()),
        T.StructField("_crawled_at", T.StringType()),
    ]
)

# Path labels are strings: partition inference would turn hour "06" into 6.
PARTITION_LABELS = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

RAW_LISTING_WITH_LABELS = T.StructType(RAW_LISTING.fields + PARTITION_LABELS.fields)

CLEANED = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url_key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("list_price", T.LongType()),
        T.StructField("discount", T.LongType()),
        T.StructField("discount_rate", T.IntegerType()),
        T.StructField("rating_average", T.DoubleType()),
        T.StructField("review_count", T.IntegerType()),
        T.StructField("quantity_sold", T.LongType()),
        T.StructField("brand_id", T.IntegerType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("primary_category_name", T.StringType()),
        T.StructField("inventory_status", T.StringType()),
        T.StructField("is_authentic", T.BooleanType()),
        T.StructField("thumbnail_url", T.StringType()),
        T.StructField("badge_count", T.IntegerType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("crawled_at", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

CLEANED_COLUMNS = tuple(f.name for f in CLEANED.fields)

READING_COLUMNS = (
    "product_id",
    "dt",
    "hour",
    "price",
    "list_price",
    "discount",
    "discount_rate",
    "rating_average",
    "review_count",
    "quantity_sold",
    "inventory_status",
    "badge_count",
    "page",
    "crawled_at",
)

# Measures carried from a reading into the daily-price fact.
READING_MEASURES = READING_COLUMNS[3:13]

HISTORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url_key", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("brand_id", T.IntegerType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("is_authentic", T.BooleanType()),
        T.StructField("thumbnail_url", T.StringType()),
        T.StructField("scd_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("valid_from_ts", T.TimestampNTZType()),
        T.StructField("valid_to_ts", T.TimestampNTZType()),
    ]
)

# Fields read from a stored product-detail response.
DETAIL_PAYLOAD = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("list_price", T.LongType()),
        T.StructField(
            "brand",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("slug", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "current_seller",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("store_id", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "categories",
            T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("is_leaf", T.BooleanType()),
                ]
            ),
        ),
        T.StructField(
            "tracking_info",
            T.StructType(
                [
                    T.StructField(
                        "amplitude",
                        T.StructType([T.StructField("is_authentic", T.BooleanType())]),
                    )
                ]
            ),
        ),
    ]
)
