"""Snapshot checks for completeness, catalog coverage and timeliness."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorline.functions.dates import weekday_from_index, weekday_index
from tenorline.keys import FEED_DATE_KEYS, PRODUCT_CURVE_KEYS, SNAPSHOT_KEYS
from tenorline.operators.catalog import listed_products
from tenorline.operators.line_counts import count_distinct_lines
from tenorline.operators.manifest import parse_listing, filter_snapshot_files
from tenorline.operators.quotes import parse_quotes, build_settlements


def snapshot_quality(lines: DataFrame) -> DataFrame:
    """Return per-snapshot metrics on duplicate or missing lines and unpriced, stale or off-date quotes."""
    is_quote = "metric_id IS NOT NULL"
    count_conditions = {
        "n_lines": "true",
        "n_second_headers": "row_pos = 0 AND metric_id IS NULL",
        "n_quotes": is_quote,
        "n_priced": f"{is_quote} AND month_rank IS NOT NULL AND price IS NOT NULL",
        "n_stale": f"{is_quote} AND updated_date < collected_date",
        "n_other_day": f"{is_quote} AND collected_date != snapshot_date",
    }
    return (
        count_distinct_lines(parse_quotes(lines), ["metric_id"], count_conditions)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.expr(
                "min(first_pos) = 0 AND max(last_pos) = sum(n_lines) - 1 AS is_whole"
            ),
            F.expr("count(DISTINCT metric_id) AS n_products"),
            *(F.sum(name).alias(name) for name in ("n_delivered", *count_conditions)),
        )
        .selectExpr(
            *SNAPSHOT_KEYS,
            "n_delivered",
            "n_lines",
            "is_whole",
            "n_second_headers > 0 AS has_second_header",
            "n_quotes",
            "n_products",
            "n_priced",
            "n_stale",
            "n_other_day",
        )
    )


def catalog_coverage(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each feed, date and product as ``unlisted``, ``absent``, ``unpriced`` or ``ok``."""
    feed_dates = lines.select(*FEED_DATE_KEYS).distinct()
    expected = feed_dates.join(listed_products(catalog), "feed_id").withColumn(
        "is_listed", F.lit(True)
    )
    quoted = (
        build_settlements(lines)
        .groupBy(*PRODUCT_CURVE_KEYS)
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr("count(price) AS n_priced"),
            F.expr(
                "max(month_rank) FILTER (WHERE price IS NOT NULL) AS last_priced_month"
            ),
        )
    )
    status = """
        CASE WHEN is_listed IS NULL THEN 'unlisted'
             WHEN n_months = 0 THEN 'absent'
             WHEN n_priced = 0 THEN 'unpriced'
             ELSE 'ok' END AS status"""
    return (
        expected.join(quoted, list(PRODUCT_CURVE_KEYS), "full")
        .fillna(0, ["n_months", "n_priced"])
        .selectExpr(
            *PRODUCT_CURVE_KEYS, "n_months", "n_priced", "last_priced_month", status
        )
    )


def find_outages(lines: DataFrame) -> DataFrame:
    """Return weekday ranges with no snapshot, from each feed's first date to the last date of any feed."""
    feed_dates = lines.select(*FEED_DATE_KEYS).distinct()
    next_day = F.date_add("snapshot_date", 1)
    end_index = feed_dates.agg(F.max(weekday_index(next_day))).scalar()
    date_window = Window.partitionBy("feed_id").orderBy("snapshot_date")
    # Keep a weekend snapshot only if it is the feed's first; it does not end an outage.
    boundary_dates = feed_dates.withColumn(
        "date_no", F.row_number().over(date_window)
    ).filter("date_no = 1 OR weekday(snapshot_date) < 5")
    gaps = boundary_dates.select(
        "feed_id",
        weekday_index(next_day).alias("first_missed"),
        F.lead(weekday_index("snapshot_date")).over(date_window).alias("back_on"),
    ).withColumn("n_days", F.coalesce("back_on", end_index) - F.col("first_missed"))
    return gaps.filter("n_days > 0").select(
        "feed_id",
        weekday_from_index(F.col("first_missed")).alias("first_day"),
        weekday_from_index(F.expr("first_missed + n_days - 1")).alias("last_day"),
        "n_days",
        F.isnull("back_on").alias("is_ongoing"),
    )


def listing_reconciliation(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Reconcile the versions in the folder listing with the loaded versions, per feed and date.

    Backfills use the listing while analyses use the loaded lines, so they disagree on any date that
    is not ``in_step``: ``not_listed`` means no file exists, ``not_loaded`` means the latest listed
    version has no loaded lines, and ``newer_loaded`` means a loaded version is newer than any file.
    """
    listed = filter_snapshot_files(parse_listing(listing)).selectExpr(
        *SNAPSHOT_KEYS, "true AS is_file"
    )
    versions = (
        listed.union(lines.selectExpr(*SNAPSHOT_KEYS, "false"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.expr("bool_or(is_file) AS is_listed"),
            F.expr("bool_or(NOT is_file) AS is_loaded"),
        )
    )
    status = """
        CASE WHEN listed_version IS NULL THEN 'not_listed'
             WHEN listed_version = highest_unloaded THEN 'not_loaded'
             WHEN listed_version < loaded_version THEN 'newer_loaded'
             ELSE 'in_step' END"""
    return (
        versions.groupBy(*FEED_DATE_KEYS)
        .agg(
            F.expr("max(version_no) FILTER (WHERE is_listed) AS listed_version"),
            F.expr("max(version_no) FILTER (WHERE is_loaded) AS loaded_version"),
            F.expr("max(version_no) FILTER (WHERE NOT is_loaded) AS highest_unloaded"),
            F.expr("count_if(NOT is_loaded) AS n_unloaded"),
            F.expr("count_if(NOT is_listed) AS n_unlisted"),
        )
        .withColumn("status", F.expr(status))
        .drop("highest_unloaded")
    )


def correction_lags(lines: DataFrame) -> DataFrame:
    """Return each feed's distribution of days until a snapshot date is final, with the cumulative share.

    A date is final once the last line of its highest version has arrived. The cumulative share shows
    how long to wait before treating a feed's published curve as final.
    """
    feed_window = Window.partitionBy("feed_id")
    cumulative_share = F.sum("n_dates").over(feed_window.orderBy("lag_days")) / F.sum(
        "n_dates"
    ).over(feed_window)
    return (
        lines.groupBy(*SNAPSHOT_KEYS)
        .agg(F.max("landed_at").alias("complete_at"))
        .groupBy(*FEED_DATE_KEYS)
        .agg(
            F.expr(
                "datediff(max_by(complete_at, version_no), snapshot_date) AS lag_days"
            ),
            F.expr("count(*) > 1 AS was_rerun"),
        )
        .groupBy("feed_id", "lag_days")
        .agg(F.expr("count(*) AS n_dates"), F.expr("count_if(was_rerun) AS n_rerun"))
        .withColumn("share_final", cumulative_share)
    )
