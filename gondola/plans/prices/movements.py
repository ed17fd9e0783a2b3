"""Changes in each supermarket's prices and assortment over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lead,
    lit,
    ln,
    struct,
    trunc,
    when,
)

from gondola.functions.local_time import local_week
from gondola.functions.retail import widen_price
from gondola.operators.ranking import top_n_per_group
from gondola.operators.series import (
    PRODUCT_KEY,
    get_daily_prices_with_previous,
    get_daily_prices,
    get_weekly_prices,
    with_previous_values,
)
from gondola.sources.tables import read_table

# Week-on-week price ratios outside this range are treated as data errors and excluded from the index.
PLAUSIBLE_RATIO_RANGE = (0.25, 4.0)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_listings")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every price change between a product's consecutive daily observations."""
    return (
        get_daily_prices_with_previous(_read_listings(spark, data_dir))
        .filter("price != previous_price")
        .selectExpr(
            "*",
            "datediff(price_date, previous_date) AS days_between",
            "price / previous_price AS price_ratio",
        )
    )


def price_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free weekly price panel, forward-filling the last known price over missed crawls."""
    next_week = lead("week_start").over(
        Window.partitionBy(*PRODUCT_KEY).orderBy("week_start")
    )
    weeks_covered = coalesce(
        (datediff(next_week, "week_start") / 7).cast("int"), lit(1)
    )
    return (
        get_weekly_prices(_read_listings(spark, data_dir))
        .withColumn("weeks_covered", weeks_covered)
        .withColumn("weeks_stale", expr("explode(sequence(0, weeks_covered - 1))"))
        .selectExpr(
            *PRODUCT_KEY,
            "date_add(week_start, 7 * weeks_stale) AS week_start",
            "price",
            "weeks_stale",
        )
    )


def price_rigidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and size of price changes by supermarket and each product's most frequent category."""
    listings = _read_listings(spark, data_dir)
    modal_categories = (
        listings.groupBy(*PRODUCT_KEY, "category")
        .count()
        .groupBy(*PRODUCT_KEY)
        .agg(expr("min_by(category, struct(-count, category)) AS category"))
    )
    return (
        get_daily_prices_with_previous(listings)
        .filter("previous_price IS NOT NULL")
        .join(modal_categories, PRODUCT_KEY)
        .groupBy("supermarket", "category")
        .agg(
            count("*").alias("pairs"),
            expr("count_if(price > previous_price) AS rises"),
            expr("count_if(price < previous_price) AS cuts"),
            expr("count_if(price != previous_price) / count(*) AS change_share"),
            expr(
                "avg(abs(ln(nullif(price, previous_price) / previous_price))) AS mean_abs_log_change"
            ),
        )
    )


def _aggregate_retained_products(
    product_weeks: DataFrame, group_cols: list[str], **aggregations: Column
) -> DataFrame:
    """Compute ``aggregations`` per group and week over the products retained from the group's previous week.

    ``product_weeks`` must hold each product's own ``previous_week``. The cohort with the latest ``previous_week``
    is retained if that matches the group's previous week; otherwise nothing was retained and the aggregates
    are 0. Also returns ``listed``, the week's product count, and ``added``, the count of first-time products.
    """
    cohorts = product_weeks.groupBy(*group_cols, "week_start", "previous_week").agg(
        count("*").alias("products"),
        *[agg_expr.alias(name) for name, agg_expr in aggregations.items()],
    )
    weekly_totals = cohorts.groupBy(*group_cols, "week_start").agg(
        F.sum("products").alias("listed"),
        expr("sum(if(previous_week IS NULL, products, 0)) AS added"),
        F.max(struct("previous_week", *aggregations)).alias("latest"),
    )
    is_retained = expr("latest.previous_week = previous_week")
    return with_previous_values(
        weekly_totals, group_cols, "week_start", previous_week="week_start"
    ).withColumns(
        {
            name: when(is_retained, col("latest")[name]).otherwise(0)
            for name in aggregations
        }
    )


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly chained Jevons index (base 100) of matched products per supermarket and category."""
    group_cols = ["supermarket", "category"]
    weekly_prices = with_previous_values(
        get_weekly_prices(_read_listings(spark, data_dir), "category"),
        [*group_cols, "code"],
        "week_start",
        previous_week="week_start",
        previous_price="price",
    )
    ratio = expr("price / previous_price")
    is_matched = ratio.between(*PLAUSIBLE_RATIO_RANGE)
    log_link = coalesce(avg(when(is_matched, ln(ratio))), lit(0.0))
    cumulative_window = Window.partitionBy(*group_cols).orderBy("week_start")
    return _aggregate_retained_products(
        weekly_prices, group_cols, matched=count_if(is_matched), log_link=log_link
    ).select(
        *group_cols,
        "week_start",
        "matched",
        exp("log_link").alias("link"),
        (100 * exp(F.sum("log_link").over(cumulative_window))).alias("price_index"),
    )


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that each supermarket added, relisted and dropped from week to week."""
    listings = _read_listings(spark, data_dir).filter("code IS NOT NULL")
    weekly_products = listings.select(
        *PRODUCT_KEY, local_week("ingestion_time").alias("week_start")
    ).distinct()
    product_weeks = with_previous_values(
        weekly_products, PRODUCT_KEY, "week_start", previous_week="week_start"
    )
    weekly_counts = _aggregate_retained_products(
        product_weeks, ["supermarket"], kept=count("*")
    )
    return with_previous_values(
        weekly_counts, ["supermarket"], "week_start", listed_before="listed"
    ).selectExpr(
        "supermarket",
        "week_start",
        "listed",
        "added",
        "listed - added - kept AS returned",
        "coalesce(listed_before, 0) - kept AS dropped",
    )


def temporary_sales(
    spark: SparkSession, data_dir: str, min_percent_off: int = 10, max_days: int = 21
) -> DataFrame:
    """Detect price cuts of at least ``min_percent_off`` that the next change reverses within ``max_days``."""
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("price_date")
    return (
        get_daily_prices_with_previous(_read_listings(spark, data_dir))
        .filter("price != previous_price")
        .withColumn("next", lead(struct("price_date", "price")).over(product_window))
        .filter(
            widen_price("price") * 100
            <= widen_price("previous_price") * (100 - min_percent_off)
        )
        .filter(datediff("next.price_date", "price_date") <= max_days)
        .filter("next.price >= previous_price")
        .selectExpr(
            *PRODUCT_KEY,
            "price_date AS start_date",
            "next.price_date AS recovery_date",
            "previous_price AS regular_price",
            "price AS sale_price",
            "1 - price / previous_price AS discount",
        )
    )


def top_price_movers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank each supermarket's largest month-over-month increases and decreases in median price."""
    # The collected list has at most 31 prices, one per day.
    median_expr = "sort_array(collect_list(price))[CAST((count(*) - 1) div 2 AS int)]"
    monthly_medians = (
        get_daily_prices(_read_listings(spark, data_dir))
        .repartition(*PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY, trunc("price_date", "month").alias("month_start"))
        .agg(expr(median_expr).alias("price"))
    )
    changes = (
        with_previous_values(
            monthly_medians,
            PRODUCT_KEY,
            "month_start",
            previous_month="month_start",
            previous_price="price",
        )
        .filter(
            "add_months(previous_month, 1) = month_start AND price != previous_price"
        )
        .selectExpr(
            "*",
            "price / previous_price AS price_ratio",
            "if(price > previous_price, 'rise', 'cut') AS direction",
        )
    )
    group_cols = ["supermarket", "month_start", "direction"]
    largest_change_first = [
        expr("if(direction = 'rise', -price_ratio, price_ratio)"),
        "code",
    ]
    return top_n_per_group(changes, group_cols, largest_change_first, top_n).selectExpr(
        *group_cols,
        "row_no + 1 AS rank_no",
        "code",
        "price",
        "previous_price",
        "price_ratio",
    )
