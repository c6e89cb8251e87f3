"""Generate small input tables with many edge cases. All text in them is synthetic."""

import csv
import datetime
import io
import random

from tenorline.functions.parsing import MONTH_NAMES
from tenorline.spec import DEFAULT_SPEC
from tests.support import TEMPLATE, datetime_at, day

FEEDS = (1, 2, -3, 2**40)
PRODUCTS = ["WTI", "USGC-HSFO", "USGC-ULSD", "Brent", 'Öl, "Straße" & Co']
UNKNOWN_PRODUCTS = [None, "wti", "WTI ", "", "灯油", "🛢", "ｚ"]
DIRTY_MONTHS = [
    None,
    "MAR2024",
    "7-Aug",
    "Q3 2024",
    "MAY\xa02024",
    "May 202",
    "ſep 24",
    "May-24\n",
]
DIRTY_PRICES = [
    None,
    "-",
    " - ",
    "",
    "0",
    "-0.0",
    "-37.63",
    "+5.",
    ".5",
    "NaN",
    "1e3",
    "64.2d",
    "９１",
]
DIRTY_DATES = [
    None,
    "2/30/2024",
    "4/12/20",
    "45295",
    " 1/2/2024 ",
    "0000-1-1",
    "1500-3-1",
]
DIRTY_TIMESTAMPS = [
    None,
    "-",
    "24:00:00 CT 03 Jan 2024",
    "16:00:00 CT 30 Feb 2024",
    "16:00:00 03 Jan 2024",
    " 0:5:9  ET (delayed) 3  JAN 2024 ",
    "12:00:00 Zürich 29 feb 2024",
]
VOLUMES = [
    "0",
    "0",
    "12",
    "4,657",
    " 4657 ",
    "46,57",
    "1,000,000,000,000",
    "999999999999",
    "-",
    None,
]
LIMITS = [
    "90.50 / 80.50",
    "No Limit / 0.01",
    " / ",
    "1/2/3",
    "No Limit",
    "",
    None,
    "\t1/ 2",
]
# In North America, clocks skip from 02:00 to 03:00 on this day.
DST_START_DAY = 70


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list]:
        quote_rows = self.quote_rows()
        curve_files, curve_rows = self.published_curves()
        return {
            "quote_rows": quote_rows,
            "page_captures": self.page_captures(),
            "inbox_files": self.inbox_files(),
            "folder_listing": self.folder_listing(quote_rows),
            "curve_files": curve_files,
            "curve_rows": curve_rows,
            "catalog_entries": self.catalog_entries(),
        }

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, alternatives: list, probability: float = 0.06):
        return self.random.choice(alternatives) if self.chance(probability) else default

    def quotes(self, product: str, day_no: int) -> list[dict]:
        """Generate one product's curve. The front month rolls weekly, and Brent prices are often stale."""
        quotes = []
        front_month = 10 + day_no // 7
        for month in range(front_month, front_month + self.random.randint(6, 9)):
            month_name = MONTH_NAMES[month % 12]
            year = 2023 + month // 12
            label_variants = [
                f"{month_name.title()}-{year % 100}",
                f" {year}-{month_name} ",
                f"{year % 100} {month_name}",
            ]
            price_offset = (
                day_no // 5 if product == "Brent" else self.random.randint(0, 12) / 4
            )
            timestamp = f"{self.random.randint(0, 23)}:07:09 CT {day(day_no):%d %b %Y}"
            date_variants = [*DIRTY_DATES, str(day(day_no - 1)), str(day(day_no + 1))]
            quote = {
                "month_label": self.mostly(
                    f"{month_name} {year}", label_variants * 4 + DIRTY_MONTHS, 0.15
                ),
                "prior_settle": self.mostly(
                    f"{30 + month / 10 + price_offset:.2f}", DIRTY_PRICES, 0.1
                ),
                "updated": self.mostly(timestamp, DIRTY_TIMESTAMPS, 0.3),
                "collected_date": self.mostly(str(day(day_no)), date_variants, 0.3),
                "last_price": self.mostly(
                    f"{31 + price_offset:.2f}", DIRTY_PRICES, 0.5
                ),
                "price_change": self.mostly(
                    f"{1 - month / 10:+.2f}", DIRTY_PRICES, 0.2
                ),
                "volume": self.random.choice(VOLUMES),
                "hi_low_limit": self.random.choice(LIMITS),
            }
            quotes.append(quote)
            if self.chance(0.04):
                quotes.append(
                    {**quote, "prior_settle": self.random.choice(["-", "31", "310.0"])}
                )
        return quotes[::-1] if self.chance(0.1) else quotes

    def snapshot(self, day_no: int) -> list[dict]:
        products = [product for product in PRODUCTS if self.chance(0.9)]
        return [
            {"metric_id": self.mostly(product, UNKNOWN_PRODUCTS, 0.03), **quote}
            for product in self.mostly(products, [[]])
            for quote in self.quotes(product, day_no)
        ]

    def quote_rows(self) -> list[dict]:
        rows = []
        for feed, days in zip(
            FEEDS, (range(1, 29), range(6, 19), range(13, 15), range(20, 27))
        ):
            for day_no in (n for n in days if self.chance(0.8)):
                for version in self.random.sample(
                    [1, 2, 10, 70_000], self.mostly(1, [2, 4], 0.3)
                ):
                    snapshot_rows = [{"month_label": "Month"}] * self.chance(
                        0.8
                    ) + self.snapshot(day_no)
                    landed_at = self.mostly(
                        datetime_at(day_no),
                        [datetime_at(day_no + 1, 6), datetime_at(day_no + 9)],
                        0.3,
                    )
                    tail_landed_at = self.mostly(
                        landed_at,
                        [datetime_at(day_no + 2, 0), datetime_at(DST_START_DAY, 2, 30)],
                        0.2,
                    )
                    for position, row in enumerate(snapshot_rows):
                        key = {
                            "feed_id": feed,
                            "snapshot_date": day(day_no),
                            "version_no": version,
                        }
                        metadata = {
                            "row_pos": position,
                            "landed_at": tail_landed_at if position > 20 else landed_at,
                        }
                        rows += [{**key, **metadata, **row}] * self.mostly(
                            1, [0, 2, 3], 0.04
                        )
        self.random.shuffle(rows)
        return rows

    def page(self, product: str, day_no: int) -> str | None:
        columns = [("Month", "month_label"), ("Prior<br>Settle", "prior_settle")]
        columns += [(self.random.choice(["Updated", "UPDATED", "Seen"]), "updated")]
        extra_headers = [
            "",
            "",
            "Volume",
            "month",
            "Prior_Settle",
            "Collected Date",
            'Notes, "desk"',
        ]
        columns += [
            (name, "volume")
            for name in self.random.sample(extra_headers, 2)
            if self.chance(0.5)
        ]
        self.random.shuffle(columns)
        header_row = "<tr>" + "".join(f"<th>{name}" for name, _ in columns)
        body = "".join(
            "<tr>"
            + "".join(f"<td>{quote[field] or ''}</td>" for _, field in columns[:width])
            for quote in self.mostly(self.quotes(product, day_no), [[]])
            for width in [self.mostly(len(columns), [1])]
        )
        table_head = self.mostly(f"<thead>{header_row}</thead>", [header_row, ""], 0.15)
        html = f"<p>Quotes<table>{table_head}{body}<tr><td colspan=9>Delayed &amp; unofficial</table>"
        return self.mostly(html, [None, "", "<p>Closed</p>", "<table></table>"], 0.1)

    def page_captures(self) -> list[dict]:
        captures = []
        start_times = [
            datetime_at(9, 8),
            datetime_at(9, 8),
            datetime_at(9, 23, 57),
            datetime_at(11),
            datetime_at(12),
            datetime_at(DST_START_DAY, 2, 10),
        ]
        for feed in FEEDS[:3]:
            for run_id, start_time in enumerate(start_times):
                is_outage = self.chance(0.15)
                for minute, product in enumerate(
                    PRODUCTS + self.random.sample(PRODUCTS, 1)
                ):
                    delay = datetime.timedelta(
                        minutes=minute, microseconds=self.mostly(0, [120], 0.5)
                    )
                    html = None if is_outage else self.page(product, 9)
                    capture = {
                        "metric_id": product,
                        "collected_at": start_time + delay,
                        "html": html,
                    }
                    num_copies = self.mostly(1, [0, 2, 2], 0.15)
                    captures += [
                        {"feed_id": feed, "run_id": run_id, **capture}
                    ] * num_copies
        self.random.shuffle(captures)
        return [
            {"capture_id": capture_id, **capture}
            for capture_id, capture in enumerate(captures)
        ]

    def csv_text(self, day_no: int) -> str | None:
        columns = [
            ("Metric ID", "metric_id"),
            (self.random.choice(["Month", "MONTH"]), "month_label"),
            ("Prior Settle", "prior_settle"),
            ("Updated", "updated"),
            (
                self.mostly("Collected Date", ["Date", "Collected / Date"], 0.2),
                "collected_date",
            ),
            (
                self.random.choice(["", "Notes, Desk", "Volume", "Volume", "updated"]),
                "volume",
            ),
        ]
        if self.chance(0.3):
            self.random.shuffle(columns)
        buffer = io.StringIO()
        line_end = self.random.choice(["\n", "\r\n"])
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.2)
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        buffer.write(self.mostly("", ["\N{BYTE ORDER MARK}", line_end], 0.4))
        writer.writerow(name for name, _ in columns)
        for row in [{"month_label": "Month"}, *self.snapshot(day_no)]:
            fields = [(row.get(field) or "").replace("\n", "") for _, field in columns]
            writer.writerow(self.mostly(fields, [fields[:3], [*fields, "surplus"], []]))
        return self.mostly(buffer.getvalue(), [None, "", "\r\n\n"], 0.1)

    def inbox_files(self) -> list[dict]:
        files = []
        for file_id in range(60):
            day_no = self.random.randint(8, 11)
            name = f"{day(day_no)} ~ Combined Output ~ v{self.random.choice([1, 2, 2, 10])}.csv"
            files.append(
                {
                    "file_id": file_id,
                    "feed_id": self.random.choice(FEEDS),
                    "file_name": self.mostly(
                        name, [f"{name} (1)", "2024-02-30 ~ A ~ v1.csv"], 0.1
                    ),
                    "modified_at": datetime_at(
                        self.random.randint(11, 13), self.random.randint(8, 10)
                    ),
                    "csv_text": self.csv_text(day_no),
                }
            )
        return files

    def folder_listing(self, quote_rows: list[dict]) -> list[tuple]:
        snapshots = {
            (row["feed_id"], row["snapshot_date"], row["version_no"])
            for row in quote_rows
        }
        entries = {
            (1, "outputs_txt", f"{day(9)} ~ WTI ~ v{version}.txt") for version in (1, 3)
        }
        for feed, date, version in sorted(snapshots):
            name = f"{date} ~ Combined Output ~ v{version}.csv"
            name_variants = [
                name.replace("v", "v0", 1),
                name.replace(".", "1."),
                f"~${name}",
                name.upper(),
            ]
            name_variants += [
                f"{date} ~ v1.2 Ü ~ v7.CSV",
                "2023-02-29 ~ A ~ v1.csv",
                f"{name}\n",
            ]
            entries.add((feed, self.mostly("outputs_csv", ["old"]), name))
            entries.add((feed, "outputs_csv", self.random.choice(name_variants)))
        return [
            (
                entry_id,
                *entry,
                self.chance(0.05),
                datetime_at(self.random.randint(19, 21)),
            )
            for entry_id, entry in enumerate(sorted(entries))
        ]

    def published_curves(self) -> tuple[list[tuple], list[dict]]:
        header_variants = [
            None,
            [],
            TEMPLATE[::-1],
            [*TEMPLATE, None],
            [*TEMPLATE, "WTI"],
            TEMPLATE[1:],
        ]
        files, rows = [], []
        for file_id in range(120):
            date = day(self.random.randint(-35, 15))
            name = self.mostly(
                f"Curve {file_id}.xlsx", [f"{file_id}.XLSX", f"ComBined {file_id}.xlsx"]
            )
            header = self.mostly(TEMPLATE, header_variants, 0.25)
            if self.chance(0.97):
                modified_at = datetime_at(self.random.randint(19, 21))
                files.append(
                    (
                        file_id,
                        self.random.choice(FEEDS[:3]),
                        date,
                        name,
                        modified_at,
                        header,
                    )
                )
            for position in range(self.random.randint(0, 7)):
                row = {
                    "curve_file_id": file_id,
                    "row_pos": position,
                    "lookup_key": self.mostly(f"{date} - {position}", [None]),
                    "month_label": self.mostly("JAN 2024", [None, " 🛢🛢🛢🛢🛢🛢🛢🛢🛢 "]),
                    "month_rank": self.mostly(202401 + position, [None, 202401], 0.15),
                    "collected_date": self.mostly(date, [None], 0.2),
                }
                for price_column in DEFAULT_SPEC.price_columns:
                    row[price_column] = self.mostly(
                        31.2, [None, float("nan"), 0.0, -31.21 / 42], 0.3
                    )
                rows += [row] * self.chance(0.9)
        return files, rows

    def catalog_entries(self) -> list[tuple]:
        names = [*PRODUCTS[:4], "WTI", None, "Never Quoted"]
        return [
            (
                feed,
                50_000 * n,
                name,
                self.mostly(f"https://quotes.example/{n},a", [None], 0.3),
            )
            for feed in FEEDS[:2]
            for n, name in enumerate(names)
        ]
