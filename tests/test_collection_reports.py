from tenorline.operators.pages import PAGE_HEADERS
from tenorline.queries.quality import capture_run_health, page_layouts
from tests.brute_force import get_latest_captures, group_rows, parse_header_and_body
from tests.support import sort_rows, read_table, collect_tuples


def test_run_health(spark, data_dir):
    def has_quotes(capture: dict) -> bool:
        return bool(parse_header_and_body(capture["html"])[1])

    catalogs = group_rows(read_table(data_dir, "catalog_entries"), "feed_id")
    expected = []
    for key, captures in group_rows(
        read_table(data_dir, "page_captures"), "feed_id", "run_id"
    ).items():
        start, *_, end = sorted(2 * [capture["collected_at"] for capture in captures])
        attempted = {capture["metric_id"] for capture in captures}
        succeeded = {
            capture["metric_id"]
            for capture in get_latest_captures(captures)
            if has_quotes(capture)
        }
        had_failure = {
            capture["metric_id"] for capture in captures if not has_quotes(capture)
        }
        in_catalog = {entry["metric_id"] for entry in catalogs[key[:1]]} - {None}
        groups_to_count = (
            captures,
            attempted,
            attempted - succeeded,
            succeeded & had_failure,
            in_catalog - attempted,
        )
        expected.append(
            (*key, start, end, start.date() != end.date(), *map(len, groups_to_count))
        )
    assert collect_tuples(capture_run_health(spark, data_dir)) == sort_rows(expected)


def test_page_layouts(spark, data_dir):
    pages = [
        {
            **capture,
            "header": tuple(
                name or f"Unnamed: {n}_level_0" for n, name in enumerate(header)
            ),
        }
        for capture in read_table(data_dir, "page_captures")
        if (header := parse_header_and_body(capture["html"])[0])
    ]
    expected = []
    for (feed_id, header), group in group_rows(pages, "feed_id", "header").items():
        timestamps = [page["collected_at"] for page in group]
        example_capture_id = max(page["capture_id"] for page in group)
        missing_headers = [
            name
            for name in PAGE_HEADERS.values()
            if name.lower() not in map(str.lower, header)
        ]
        expected.append(
            (
                feed_id,
                list(header),
                len(group),
                min(timestamps),
                max(timestamps),
                example_capture_id,
                missing_headers,
            )
        )
    assert collect_tuples(page_layouts(spark, data_dir)) == sort_rows(expected)
