"""Grouping keys for each grain, and the bounds on group size.

Tables grow with the number of feeds and runs, and may be heavily skewed towards one feed. Windows
and collected lists are therefore only used on bounded groups: a curve has at most 1,200 contract
months (labels cover the years 2000 to 2099), and a series has one row per calendar day. Larger
groups use partial aggregation or ``tenorline.operators.ordering``.
"""

FEED_DATE_KEYS = ("feed_id", "snapshot_date")
SNAPSHOT_KEYS = (*FEED_DATE_KEYS, "version_no")
LINE_KEYS = (*SNAPSHOT_KEYS, "row_pos")
RUN_KEYS = ("feed_id", "run_id")

CONTRACT_KEYS = ("metric_id", "month_rank")
FEED_PRODUCT_KEYS = ("feed_id", "metric_id")
PRODUCT_CURVE_KEYS = (*FEED_DATE_KEYS, "metric_id")
SERIES_KEYS = ("feed_id", *CONTRACT_KEYS)
