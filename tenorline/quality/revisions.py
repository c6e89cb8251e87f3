"""Audit trail of corrections: snapshot diffs, validity intervals and point-in-time prices."""

import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorline.keys import CONTRACT_KEYS, FEED_DATE_KEYS, SERIES_KEYS, SNAPSHOT_KEYS
from tenorline.operators.ordering import boundary_partition_key, with_lag
from tenorline.operators.quotes import (
    parse_contract_lines,
    get_last_per_contract,
    filter_by_snapshots,
    filter_priced,
)

# A feed that runs all day has an unbounded number of versions, so sort them in buckets of 2^16.
_VERSION_BLOCK = "shiftright(version_no, 16)"


def snapshot_revisions(lines: DataFrame) -> DataFrame:
    """Return the quotes that each snapshot added, removed or repriced relative to its previous version."""
    reruns = with_lag(
        lines.select(*SNAPSHOT_KEYS).distinct(),
        "prev_version_no",
        F.col("version_no"),
        keys=FEED_DATE_KEYS,
        order=["version_no"],
        block=F.expr(_VERSION_BLOCK),
    ).filter("prev_version_no IS NOT NULL")
    # Aggregate the old and new versions in one group to avoid a full outer join.
    compared_versions = reruns.selectExpr(
        *FEED_DATE_KEYS,
        "version_no AS rerun_no",
        "prev_version_no",
        "explode(array(version_no, prev_version_no)) AS version_no",
    )
    change_kind = """
        CASE WHEN NOT in_old THEN 'added'
             WHEN NOT in_new THEN 'removed'
             WHEN old_price IS DISTINCT FROM new_price THEN 'changed' END AS change_kind"""
    quotes = filter_by_snapshots(
        get_last_per_contract(parse_contract_lines(lines), SNAPSHOT_KEYS, ["price"]),
        compared_versions,
    )
    return (
        quotes.join(compared_versions, list(SNAPSHOT_KEYS))
        .groupBy(*FEED_DATE_KEYS, "rerun_no", *CONTRACT_KEYS, "prev_version_no")
        .agg(
            F.expr("bool_or(version_no < rerun_no) AS in_old"),
            F.expr("bool_or(version_no = rerun_no) AS in_new"),
            F.expr("max(price) FILTER (WHERE version_no < rerun_no) AS old_price"),
            F.expr("max(price) FILTER (WHERE version_no = rerun_no) AS new_price"),
        )
        .selectExpr(
            *FEED_DATE_KEYS,
            "rerun_no AS version_no",
            *CONTRACT_KEYS,
            "prev_version_no",
            change_kind,
            "old_price",
            "new_price",
        )
        .filter("change_kind IS NOT NULL")
    )


def build_validity_intervals(lines: DataFrame) -> DataFrame:
    """Return SCD Type 2 price intervals per contract, each ending at the snapshot that superseded it.

    A contract has a price in every run, which is too many rows for one task on a high-frequency feed.
    Intervals are built within each day first; only a day's first and last can merge across days.
    """
    prices = filter_priced(
        get_last_per_contract(parse_contract_lines(lines), SNAPSHOT_KEYS, ["price"])
    )
    day_window = Window.partitionBy(*SERIES_KEYS, "snapshot_date").orderBy("version_no")
    is_unchanged = F.col("price") == F.lag("price").over(day_window)
    daily_intervals = _get_streak_starts(
        prices.withColumn("n_snapshots", F.lit(1)), day_window, is_unchanged
    ).withColumns(
        {
            "opens_day": F.row_number().over(day_window) == 1,
            "next_version": F.lead("version_no").over(day_window),
            "lane": boundary_partition_key(day_window, F.col("snapshot_date")),
        }
    )
    merge_window = Window.partitionBy(*SERIES_KEYS, "lane").orderBy(
        "snapshot_date", "version_no"
    )
    is_continuation = F.col("opens_day") & (
        F.col("price") == F.lag("price").over(merge_window)
    )
    intraday_end = F.expr(
        "IF(next_version IS NULL, NULL, struct(snapshot_date, next_version AS version_no))"
    )
    previous_end = F.coalesce(
        F.lag(intraday_end).over(merge_window), F.struct("snapshot_date", "version_no")
    )
    return (
        _get_streak_starts(
            daily_intervals.withColumn("previous_end", previous_end),
            merge_window,
            is_continuation,
        )
        .withColumn(
            "end", F.coalesce(intraday_end, F.lead("previous_end").over(merge_window))
        )
        .selectExpr(
            *SERIES_KEYS,
            "snapshot_date AS from_date",
            "version_no AS from_version",
            "end.snapshot_date AS to_date",
            "end.version_no AS to_version",
            "price",
            "n_snapshots",
            "end IS NULL AS is_current",
        )
    )


def _get_streak_starts(
    df: DataFrame, window: WindowSpec, is_continuation: Column
) -> DataFrame:
    """Return rows where ``is_continuation`` is not true, with ``n_snapshots`` summed over each streak.

    All steps share one sort. Most streaks are a single row, so a groupBy would buffer every row again.
    """
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_snapshots = F.col("n_snapshots")
    remaining = (
        F.sum(n_snapshots).over(full_window)
        - F.sum(n_snapshots).over(cumulative_window)
        + n_snapshots
    )
    return (
        df.withColumns({"_continues": is_continuation, "_remaining": remaining})
        .filter("_continues IS NOT TRUE")
        .withColumn(
            "n_snapshots",
            F.col("_remaining") - F.lead("_remaining", default=0).over(window),
        )
        .drop("_continues", "_remaining")
    )


def get_prices_as_of(
    lines: DataFrame, cutoff: datetime.timedelta = datetime.timedelta(days=1, hours=6)
) -> DataFrame:
    """Return point-in-time prices per feed and date, as of ``cutoff`` after the start of that date.

    Prices come from the latest snapshot that had started to arrive, which may be older or incomplete.
    """
    # The first date whose cutoff falls after the line's arrival.
    known_from = F.date_add(F.to_date(F.col("landed_at") - F.lit(cutoff)), 1)
    dated_lines = lines.withColumn(
        "known_from", F.greatest("snapshot_date", known_from)
    )
    # Emit two events per snapshot: its reporting date and the date it becomes available.
    events_expr = """
        inline(array(
            struct(snapshot_date AS as_of_date, true AS is_asked, NULL AS snapshot),
            struct(known_from AS as_of_date, false AS is_asked,
                   struct(snapshot_date, version_no) AS snapshot)))"""
    cumulative_window = Window.partitionBy("feed_id").orderBy("as_of_date")
    as_of_snapshots = (
        dated_lines.groupBy(*SNAPSHOT_KEYS)
        .agg(F.min("known_from").alias("known_from"))
        .selectExpr("feed_id", events_expr)
        .groupBy("feed_id", "as_of_date")
        .agg(
            F.bool_or("is_asked").alias("is_asked"), F.max("snapshot").alias("snapshot")
        )
        .withColumn("snapshot", F.max("snapshot").over(cumulative_window))
        .filter("is_asked AND snapshot IS NOT NULL")
        .select("feed_id", "as_of_date", "snapshot.*")
    )
    quotes = get_last_per_contract(
        parse_contract_lines(dated_lines),
        [*SNAPSHOT_KEYS, "known_from"],
        ["row_pos", "price"],
    )
    available_quotes = quotes.join(as_of_snapshots, list(SNAPSHOT_KEYS)).filter(
        "known_from <= as_of_date"
    )
    return get_last_per_contract(
        available_quotes, [*SNAPSHOT_KEYS, "as_of_date"], ["price"]
    ).select(
        "feed_id", "as_of_date", *CONTRACT_KEYS, "snapshot_date", "version_no", "price"
    )
