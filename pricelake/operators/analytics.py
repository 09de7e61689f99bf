"""Analyses over readings, price changes and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions import calendar as cal
from pricelake.functions.keys import differs_from_previous


def period_buckets(readings: DataFrame) -> DataFrame:
    """Each reading with its week start (Monday), month start and end, and next month's start."""
    d = F.col("dt")
    return readings.select(
        "product_id",
        "dt",
        "hour",
        cal.week_start(d).alias("week_start"),
        cal.month_start(d).alias("month_start"),
        cal.month_end(d).alias("month_end"),
        cal.next_month_start(d).alias("next_month_start"),
    )


def elapsed_periods(changes: DataFrame) -> DataFrame:
    """Time between consecutive price changes of a product, as boundaries crossed.

    Days, Sunday-based weeks and months crossed; swapping the two times
    negates each count.
    """
    w = Window.partitionBy("product_id").orderBy("changed_at", "dt", "hour")
    prev = F.lag("changed_at").over(w)
    x = changes.select("product_id", "dt", "hour", "changed_at", prev.alias("prev_changed_at"), F.row_number().over(w).alias("__n"))
    x = x.where(F.col("__n") > 1)
    p, c = F.col("prev_changed_at"), F.col("changed_at")
    return x.select(
        "product_id",
        "dt",
        "hour",
        "prev_changed_at",
        "changed_at",
        cal.days_crossed(p, c).alias("days"),
        cal.weeks_crossed(p, c).alias("weeks"),
        cal.months_crossed(p, c).alias("months"),
    )


def price_profile(rows: DataFrame, group_col: str, group_expr) -> DataFrame:
    """Count and min, mean and max of positive prices per category and a calendar bucket."""
    r = rows.where(F.col("price").isNotNull() & (F.col("price") != 0))
    return r.groupBy("category_id", group_expr.alias(group_col)).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("price").alias("min_price"),
        F.avg("price").cast("double").alias("avg_price"),
        F.max("price").alias("max_price"),
    )


def promotion_summary(rows: DataFrame) -> DataFrame:
    """Share of readings on discount, and the mean and max discount rate, per category and day."""
    disc = F.col("discount_rate") > 0
    return rows.groupBy("category_id", "date_key").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(disc).alias("discounted"),
        (F.count_if(disc) / F.count(F.lit(1))).cast("double").alias("discounted_share"),
        F.avg(F.when(disc, F.col("discount_rate"))).cast("double").alias("mean_rate"),
        F.max("discount_rate").alias("max_rate"),
    )


def stock_status(readings: DataFrame) -> DataFrame:
    """In stock, out of stock, or a suspected zero-price error, with an effective price."""
    price = F.col("price")
    avail = F.col("inventory_status") == F.lit("available")
    status = (
        F.when(price.isNull(), F.lit("unknown"))
        .when((price == 0) & avail, F.lit("suspect_zero"))
        .when(price == 0, F.lit("out_of_stock"))
        .otherwise(F.lit("in_stock"))
    )
    return readings.select("product_id", "dt", "hour", "price", "inventory_status", status.alias("status")).withColumn(
        "effective_price", F.when(F.col("status") == "in_stock", price)
    )


def stockout_spells(status: DataFrame) -> DataFrame:
    """Per product: out-of-stock rate and the count, mean and longest length of out-of-stock runs.

    Runs are numbered by a running count of their starts; both aggregations
    and the final join reuse the window's partitioning by product.
    """
    w = Window.partitionBy("product_id").orderBy("dt", "hour")
    oos = F.col("status") == F.lit("out_of_stock")
    s = status.select("product_id", "dt", "hour", oos.alias("__oos"))
    s = s.withColumn("__start", F.col("__oos") & ~F.coalesce(F.lag("__oos").over(w), F.lit(False)))
    s = s.withColumn("__run", F.sum(F.col("__start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_product = s.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if("__oos").alias("oos_readings"),
        F.count_if("__start").alias("spells"),
    )
    longest = (
        s.where("__oos")
        .groupBy("product_id", "__run")
        .agg(F.count(F.lit(1)).alias("__len"))
        .groupBy("product_id")
        .agg(F.max("__len").alias("longest_spell"))
    )
    out = per_product.join(longest, "product_id", "left")
    return out.select(
        "product_id",
        "readings",
        "oos_readings",
        (F.col("oos_readings") / F.col("readings")).cast("double").alias("oos_rate"),
        "spells",
        F.when(F.col("spells") > 0, F.col("oos_readings") / F.col("spells")).cast("double").alias("mean_spell_length"),
        F.coalesce(F.col("longest_spell"), F.lit(0)).cast("long").alias("longest_spell"),
    )


def rating_history(readings: DataFrame) -> DataFrame:
    """Rating and review count only when they change, as intervals up to the next change."""
    w = Window.partitionBy("product_id").orderBy("dt", "hour")
    kept = readings.select(
        "product_id",
        "dt",
        "hour",
        "rating_average",
        "review_count",
        ((F.row_number().over(w) == 1) | differs_from_previous(["rating_average", "review_count"], w)).alias("__keep"),
    ).where("__keep")
    return kept.select(
        "product_id",
        F.col("dt").alias("from_dt"),
        F.col("hour").alias("from_hour"),
        "rating_average",
        "review_count",
        F.lead("dt").over(w).alias("to_dt"),
        F.lead("hour").over(w).alias("to_hour"),
    )


def product_digest(readings: DataFrame, typed: DataFrame, max_prices: int = 10) -> DataFrame:
    """Per product: its first distinct prices in order of appearance, a name, and any stock-out.

    Each distinct price is reduced to its first appearance before the top
    ``max_prices`` per product are kept, so no product's whole sequence is
    ever collected.
    """
    first_seen = (
        readings.where(F.col("price").isNotNull())
        .groupBy("product_id", "price")
        .agg(F.min(F.struct("dt", "hour")).alias("__first"))
    )
    w = Window.partitionBy("product_id").orderBy("__first", "price")
    capped = first_seen.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= max_prices)
    prices = capped.groupBy("product_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("__n", "price"))), lambda x: x["price"].cast("string")),
            ",",
        ).alias("prices")
    )
    stats = readings.groupBy("product_id").agg(
        F.bool_or(F.coalesce(F.col("inventory_status") == F.lit("out_of_stock"), F.lit(False))).alias("ever_out_of_stock"),
        F.count(F.lit(1)).alias("readings"),
    )
    names = typed.groupBy("product_id").agg(F.min("name").alias("any_name"))
    out = stats.join(prices, "product_id", "left").join(names, "product_id", "left")
    return out.select("product_id", "prices", "any_name", "ever_out_of_stock", "readings")


def top_price_drops(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest relative price drops of each day (a top-k report)."""
    drops = changes.where((F.col("old_price") > 0) & (F.col("new_price") < F.col("old_price"))).withColumn(
        "drop_pct", ((F.col("old_price") - F.col("new_price")) * F.lit(100.0) / F.col("old_price")).cast("double")
    )
    w = Window.partitionBy("dt").orderBy(F.col("drop_pct").desc(), F.col("product_id").asc(), F.col("hour").asc())
    ranked = drops.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("dt", F.col("rank").cast("int"), "product_id", "hour", "old_price", "new_price", "drop_pct")


def all_time_low(readings: DataFrame) -> DataFrame:
    """Products whose latest price is their lowest positive price ever, after being higher."""
    agg = readings.groupBy("product_id").agg(
        F.max(F.struct("dt", "hour", "price")).alias("__last"),
        F.min(F.when(F.col("price") > 0, F.col("price"))).alias("__min_pos"),
        F.max("price").alias("max_price"),
    )
    last_price = F.col("__last.price")
    return agg.where(
        (last_price > 0) & (last_price == F.col("__min_pos")) & (F.col("max_price") > last_price)
    ).select(
        "product_id",
        F.col("__last.dt").alias("last_dt"),
        F.col("__last.hour").alias("last_hour"),
        last_price.alias("price"),
        "max_price",
    )


def approx_distinct_products(listings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct products per category and day with mergeable HLL sketches.

    Sketches are built per map task and merged after the shuffle, so a group
    never needs its ids in one place. Small groups stay exact: the sketch
    keeps individual hashes until it grows.
    """
    return listings.where(F.col("id").isNotNull()).groupBy("category", "dt").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_k)).cast("long").alias("products")
    )


def approx_price_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile positive price per category and week."""
    r = rows.where(F.col("price").isNotNull() & (F.col("price") != 0))
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    out = r.groupBy("category_id", cal.week_start(F.col("dt")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("__q")
    )
    return out.select(
        "category_id", "week_start", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def category_price_index(readings: DataFrame, base: float = 100.0) -> DataFrame:
    """Chained daily price index per category from day-over-day price relatives.

    A product's daily price is the mean of its positive readings that day
    (in the category of those readings). Its relative is that price over its
    price on the day before, when it was priced then. A category's daily
    change is the geometric mean of its relatives (a Jevons index), and the
    index chains the changes from ``base`` on the category's first day.
    Both windows run on aggregated rows: per product over its days, per
    category over its days.
    """
    daily = (
        readings.where(F.col("price") > 0)
        .groupBy("category_id", "product_id", "dt")
        .agg(F.avg("price").alias("p"))
    )
    w = Window.partitionBy("category_id", "product_id").orderBy("dt")
    rel = daily.withColumn("__prev_dt", F.lag("dt").over(w)).withColumn("__prev_p", F.lag("p").over(w))
    rel = rel.withColumn(
        "__log_rel",
        F.when(F.col("__prev_dt") == F.date_sub(F.col("dt"), 1), F.log(F.col("p") / F.col("__prev_p"))),
    )
    per_day = rel.groupBy("category_id", "dt").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("__log_rel").alias("pairs"),
        F.avg("__log_rel").alias("__avg_log"),
    )
    wc = Window.partitionBy("category_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "category_id",
        "dt",
        "products",
        "pairs",
        F.exp("__avg_log").alias("day_change"),
        (F.lit(base) * F.exp(F.coalesce(F.sum("__avg_log").over(wc), F.lit(0.0)))).alias("price_index"),
    )


def seller_share(cleaned: DataFrame) -> DataFrame:
    """Each seller's share of a category's listings and of its discounted ones, per day.

    Listings without a seller form one group. The shares of a category and day
    add up to 1; without any discounted listing the discounted share is NULL.
    """
    per_seller = cleaned.groupBy("category_id", "dt", "seller_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(F.col("discount_rate") > 0).alias("discounted")
    )
    whole = Window.partitionBy("category_id", "dt")
    return per_seller.withColumn(
        "listing_share", F.col("listings") / F.sum("listings").over(whole)
    ).withColumn("discounted_share", F.try_divide(F.col("discounted").cast("double"), F.sum("discounted").over(whole)))


def sales_estimate(readings: DataFrame) -> DataFrame:
    """Units sold and revenue per category and day, from the growth of sold counters.

    A counter that falls adds nothing, and a product's first counter only sets
    the start. Units are priced at the product's latest price above 0.
    """
    by_product = Window.partitionBy("product_id").orderBy("dt", "hour")
    so_far = by_product.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unit_price = F.coalesce(F.last(F.when(F.col("price") > 0, F.col("price")), ignorenulls=True).over(so_far), F.lit(0))
    before = F.lag("quantity_sold").over(by_product)
    grown = F.when(before.isNotNull(), F.greatest(F.col("quantity_sold") - before, F.lit(0))).cast("long")
    return (
        readings.withColumn("unit_price", unit_price)
        .where(F.col("quantity_sold").isNotNull())
        .withColumn("units", grown)
        .where(F.col("units").isNotNull())
        .groupBy("category_id", "dt")
        .agg(
            F.count_distinct(F.when(F.col("units") > 0, F.col("product_id"))).alias("selling_products"),
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.col("unit_price")).alias("revenue"),
        )
    )


def genuine_discounts(readings: DataFrame, days: int = 30) -> DataFrame:
    """Every promotion with the lowest price of the ``days`` days before it.

    A promotion is a run of readings with a discount rate. It is genuine if its
    lowest price is below every price before it; readings at price 0 are
    stock-outs and do not count.
    """
    by_product = Window.partitionBy("product_id").orderBy("dt", "hour")
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("dt")).rangeBetween(-days, -1)
    same_day = Window.partitionBy("product_id", "dt").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    priced = readings.where(F.col("price") > 0).withColumn("promoted", F.coalesce(F.col("discount_rate") > 0, F.lit(False)))
    priced = priced.select(
        "*",
        F.count_if(~F.col("promoted")).over(by_product).alias("run"),
        F.least(F.min("price").over(by_day), F.min("price").over(same_day)).alias("lowest_before"),
    )
    first = F.min(F.struct("dt", "hour", "lowest_before"))
    last = F.max(F.struct("dt", "hour"))
    return (
        priced.where("promoted")
        .groupBy("product_id", "run")
        .agg(
            first.alias("first"),
            last.alias("last"),
            F.count(F.lit(1)).alias("readings"),
            F.max("discount_rate").alias("claimed_rate"),
            F.min("price").alias("promo_price"),
        )
        .select(
            "product_id",
            F.col("first.dt").alias("start_dt"),
            F.col("first.hour").alias("start_hour"),
            F.col("last.dt").alias("end_dt"),
            F.col("last.hour").alias("end_hour"),
            "readings",
            "claimed_rate",
            "promo_price",
            F.col("first.lowest_before").alias("prior_low"),
            (F.col("promo_price") < F.col("first.lowest_before")).alias("genuine"),
        )
    )
