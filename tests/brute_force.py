"""Row-by-row pure Python reference implementations of the page and curve jobs."""

import csv
import datetime
import io
import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from operator import itemgetter

from tenorline.operators.pages import PAGE_HEADERS
from tenorline.operators.snapshot_files import REQUIRED_FIELDS
from tenorline.spec import DEFAULT_SPEC
from tests.support import read_table


def group_rows(rows: Iterable[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


class _FirstTableParser(HTMLParser):
    """Parse the first HTML table into ``sections``: ``(tag, rows)`` pairs, where each row is a list of cells."""

    def __init__(self):
        super().__init__()
        self.depth = 0
        self.is_done = False
        self.open_templates = 0
        self.sections = None
        self.row = None
        self.cell = None

    def handle_starttag(self, tag, attrs):
        self.open_templates += tag == "template"
        if self.is_done or self.open_templates:
            return
        if tag == "table":
            self.is_done = self.depth == 1 and self.cell is None
            self.sections = self.sections or [("tbody", [])]
            self.depth += 1
        elif tag == "br":
            self.handle_data(" ")
        elif self.depth == 1 and tag in ("thead", "tbody", "tfoot"):
            self.sections.append((tag, []))
            self.row = self.cell = None
        elif self.depth == 1 and tag in ("tr", "td", "th"):
            if tag == "tr" or self.row is None:
                self.row, self.cell = [], None
                self.sections[-1][1].append(self.row)
            if tag != "tr":
                self.cell = {
                    "colspan": "1",
                    "rowspan": "1",
                    **dict(attrs),
                    "tag": tag,
                    "text": "",
                }
                self.row.append(self.cell)

    def handle_endtag(self, tag):
        if self.open_templates:
            self.open_templates -= tag == "template"
        elif tag == "table" and self.depth:
            self.depth -= 1
            self.is_done |= self.depth == 0
        elif self.depth == 1 and not self.is_done:
            if tag == self.sections[-1][0]:
                self.handle_starttag("tbody", [])
            elif tag == "tr":
                self.row = self.cell = None
            elif self.cell and tag == self.cell["tag"]:
                self.cell = None

    def handle_data(self, data):
        if self.cell and not self.is_done and not self.open_templates:
            self.cell["text"] += data


def first_table(html: str | None) -> list[tuple[bool, list]] | None:
    parser = _FirstTableParser()
    parser.feed(html or "")
    parser.close()
    if parser.sections is None:
        return None
    has_thead = any(tag == "thead" for tag, _ in parser.sections)
    table, only_th_so_far = [], True
    for tag, rows in parser.sections:
        grid = defaultdict(dict)
        for y, row in enumerate(rows):
            x = 0
            for cell in row:
                for _ in range(int(cell["colspan"]) or 1):
                    while x in grid[y]:
                        x += 1
                    for row_offset in range(int(cell["rowspan"]) or len(rows)):
                        grid[y + row_offset][x] = " ".join(cell["text"].split()) or None
            if row:
                only_th_so_far &= all(cell["tag"] == "th" for cell in row)
                cells = [grid[y].get(x) for x in range(max(grid[y]) + 1)]
                table.append((tag == "thead" if has_thead else only_th_so_far, cells))
    return table


def parse_header_and_body(html: str | None) -> tuple[list | None, list[list]]:
    table = first_table(html) or []
    header = next((cells for is_header, cells in table if is_header), None)
    return header, [cells for is_header, cells in table if not is_header][:-1]


def parse_page_fields(html: str | None) -> list[dict]:
    header, body = parse_header_and_body(html)
    names = [(name or "").lower() for name in header or []]
    rows = []
    for position, cells in enumerate(body):
        padded = cells + [None] * len(names)
        by_name = {name: padded[names.index(name)] for name in names}
        fields = {
            field: by_name.get(name.lower()) for field, name in PAGE_HEADERS.items()
        }
        rows.append({"row_pos": position, **fields})
    return rows


def get_latest_captures(captures: list[dict]) -> list[dict]:
    sort_key = itemgetter("collected_at", "capture_id")
    return sorted(
        (
            max(attempts, key=sort_key)
            for attempts in group_rows(captures, "metric_id").values()
        ),
        key=sort_key,
    )


def assign_run_versions(
    captures: list[dict], listed_dates: list[dict]
) -> list[tuple[dict, list[dict]]]:
    """Return the key fields and quote rows of each run, in version order."""
    versions = {
        (row["feed_id"], row["snapshot_date"]): row["version_no"]
        for row in listed_dates
    }
    runs = [
        get_latest_captures(run)
        for run in group_rows(captures, "feed_id", "run_id").values()
    ]
    result = []
    for run in sorted(
        runs, key=lambda run: (run[-1]["collected_at"], run[-1]["run_id"])
    ):
        feed_id = run[-1]["feed_id"]
        snapshot_date = run[-1]["collected_at"].date()
        versions[feed_id, snapshot_date] = versions.get((feed_id, snapshot_date), 0) + 1
        run_key = {
            "feed_id": feed_id,
            "run_id": run[-1]["run_id"],
            "snapshot_date": snapshot_date,
            "version_no": versions[feed_id, snapshot_date],
        }
        rows = [
            {
                **run_key,
                "metric_id": page["metric_id"],
                **fields,
                "collected_timestamp": f"{page['collected_at']:%H:%M:%S.%f}",
                "collected_date": page["collected_at"].date(),
            }
            for page in run
            for fields in parse_page_fields(page["html"])
        ]
        result.append((run_key, rows))
    return result


def _parse_time(text: str, *formats: str) -> datetime.datetime | None:
    for fmt in formats if text.isascii() else ():
        try:
            return datetime.datetime.strptime(text, fmt)
        except ValueError:
            continue
    return None


def month_rank(label: str | None) -> int | None:
    year, *names = sorted(re.split("[ -]", (label or "").strip(" ")))
    month = _parse_time(names[0], "%b") if len(names) == 1 else None
    if month and re.fullmatch("[0-9]{2}|[0-9]{4}", year):
        return 200000 + 100 * int(year[-2:]) + month.month
    return None


def price(text: str | None) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-. ") else None
    except (TypeError, ValueError):
        return None


def parse_update_timestamp(text: str | None) -> dict:
    tokens = [token for token in (text or "").split(" ") if token]
    timestamp = _parse_time("|".join(tokens[:1] + tokens[-3:]), "%H:%M:%S|%d|%b|%Y")
    if len(tokens) < 5 or timestamp is None:
        return dict.fromkeys(["updated_date", "updated_time", "updated_time_zone"])
    time = f"{timestamp:%I:%M %p}"
    return {
        "updated_date": timestamp.date(),
        "updated_time": time,
        "updated_time_zone": tokens[1],
    }


def date(text: object) -> datetime.date | None:
    parsed = _parse_time(str(text).strip(" ").replace(" ", "|"), "%m/%d/%Y", "%Y-%m-%d")
    return parsed and parsed.date()


def build_curve(lines: list[dict]) -> list[dict]:
    """Build the curve from one snapshot's product lines."""
    months = defaultdict(dict)
    for line in sorted(lines, key=itemgetter("row_pos")):
        if rank := month_rank(line["month_label"]):
            months[rank][line["metric_id"]] = line
    rows = []
    for tenor, (rank, products) in enumerate(sorted(months.items())):
        row = {
            "tenor": tenor,
            **dict.fromkeys(DEFAULT_SPEC.columns),
            "month_rank": rank,
        }
        row["month_label"] = min(line["month_label"] for line in products.values())
        for product in DEFAULT_SPEC.products:
            row[product.column] = price(
                products.get(product.metric_id, {}).get("prior_settle")
            )
        for _, line in sorted(products.items()):
            metadata = {
                "collected_date": date(line["collected_date"]),
                **parse_update_timestamp(line["updated"]),
            }
            row.update({name: row[name] or value for name, value in metadata.items()})
        row["lookup_key"] = (
            row["collected_date"] and f"{row['collected_date']} - {tenor}"
        )
        row["usgc_hsfo"] = (
            None if row["usgc_hsfo_bbl"] is None else row["usgc_hsfo_bbl"] / 42
        )
        rows.append(row)
    return rows


def trim_curve(rows: list[dict]) -> list[dict]:
    while rows and any(
        rows[-1][column] is None for column in DEFAULT_SPEC.required_prices
    ):
        rows = rows[:-1]
    return rows


def read_accepted_deliveries(data_dir: str) -> dict[tuple, list[dict]]:
    """Return the loadable files, with their version and product ``lines``, grouped by feed and snapshot date."""
    files = []
    for file in read_table(data_dir, "inbox_files"):
        name_match = re.fullmatch(
            r"(\d{4}-\d\d-\d\d) ~ [^~]+ ~ v(\d{1,9})\.\w+", file["file_name"]
        )
        text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *rows = [row for row in csv.reader(io.StringIO(text)) if row] or [[]]
        header = [
            column.lower().replace(" ", "_").replace("_/_", "_") for column in header
        ]
        if (
            name_match
            and date(name_match[1])
            and set(header) >= set(REQUIRED_FIELDS.values())
        ):
            positions = {
                field: header.index(column) for field, column in REQUIRED_FIELDS.items()
            }
            lines = [
                {
                    "row_pos": n,
                    **{
                        f: dict(enumerate(row)).get(p) or None
                        for f, p in positions.items()
                    },
                }
                for n, row in enumerate(rows)
            ]
            snapshot_key = {
                "snapshot_date": date(name_match[1]),
                "version_no": int(name_match[2]),
            }
            files.append(
                {
                    **file,
                    **snapshot_key,
                    "lines": [line for line in lines if line["metric_id"]],
                }
            )
    return group_rows(files, "feed_id", "snapshot_date")
