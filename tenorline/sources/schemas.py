"""Explicit schemas for all input tables. Raw fields are kept as strings and parsed downstream."""

SCHEMAS = {
    # One row per delivered line of a snapshot file. Redelivered lines appear as duplicates.
    "quote_rows": """
        feed_id bigint, snapshot_date date, version_no int, row_pos int, landed_at timestamp_ntz,
        metric_id string, month_label string, last_price string, price_change string,
        prior_settle string, open_price string, high_price string, low_price string, volume string,
        hi_low_limit string, updated string, collected_timestamp string, collected_date string""",
    # One row per stored quote page.
    "page_captures": """
        capture_id bigint, feed_id bigint, run_id bigint, metric_id string,
        collected_at timestamp_ntz, html string""",
    # One row per delivery of a snapshot CSV file.
    "inbox_files": """
        file_id bigint, feed_id bigint, file_name string, modified_at timestamp_ntz,
        csv_text string""",
    # One row per file or subdirectory in a feed's folders.
    "folder_listing": """
        entry_id bigint, feed_id bigint, folder string, file_name string, is_dir boolean,
        modified_at timestamp_ntz""",
    # One row per published file. col_names holds the header, or null if the file is unreadable.
    "curve_files": """
        curve_file_id bigint, feed_id bigint, snapshot_date date, file_name string,
        modified_at timestamp_ntz, col_names array<string>""",
    # One row per data row of a published file.
    "curve_rows": """
        curve_file_id bigint, row_pos int, lookup_key string, month_label string, month_rank int,
        brent double, gasoline_rbob double, nyh_ulsd_heating_oil double, usgc_hsfo_bbl double,
        usgc_ulsd double, wti double, updated_time_zone string, collected_date date,
        updated_date date, updated_time string, usgc_hsfo double""",
    # One row per line of a feed's product catalog.
    "catalog_entries": "feed_id bigint, row_pos int, metric_id string, href string",
    # The column display names required in every published curve, in order.
    "template_columns": "col_pos int, col_name string",
}
