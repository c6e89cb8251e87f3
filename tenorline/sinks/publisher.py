"""Publish curve files for downstream consumers to one or more destinations.

    <destination>/daily/feed_id=7/Data_Vertical/Forward Settles 2024-01-05.csv
    <destination>/daily/feed_id=7/Context/Forward Settles 2024-01-05.csv
    <destination>/<history name>/Combined_Vertical/part-*.csv
    <destination>/<history name>/Context/part-*.csv

Data files use the template's columns, and context files have no header. The histories of all feeds
form one sorted dataset whose last column is ``feed_id``. With ``history_per_feed``, the output is
partitioned into ``feed_id=<n>`` directories instead, which scales to a few thousand feeds.
"""

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tenorline.functions.names import unversioned_name
from tenorline.keys import FEED_DATE_KEYS
from tenorline.operators.columns import (
    conform_to_template,
    quoted_col,
    resolve_template_sources,
)
from tenorline.operators.context import daily_context, history_context
from tenorline.session import Scratch, run_concurrently
from tenorline.sinks.part_files import install_parts
from tenorline.sinks.text_files import to_csv_lines, write_text_files
from tenorline.spec import DEFAULT_SPEC, CurveSpec

DAILY_FOLDER = "daily"
# Report section names that downstream consumers depend on.
DAILY_DATA = "Data_Vertical"
HISTORY_DATA = "Combined_Vertical"
CONTEXT = "Context"

_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Publisher:
    """Publishes daily curves and histories. Inputs are scanned more than once, so cache or materialize them."""

    destinations: Sequence[str]
    template: Sequence[str]
    catalog: DataFrame
    spec: CurveSpec = DEFAULT_SPEC
    label: str = "Forward Settles"
    history_name: str = "history"
    history_per_feed: bool = False

    def __post_init__(self):
        """Validate the configuration before anything is written."""
        if isinstance(self.destinations, str) or not self.destinations:
            raise ValueError("destinations must be a list of one or more folders")
        if "/" in self.history_name or not self.history_name.strip(". "):
            raise ValueError("history_name must be the name of one folder")
        resolve_template_sources(self.template, self.spec.columns, self.spec)

    def publish_daily(
        self, curves_df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Overwrite the curve and context files for each feed and date in ``curves_df``.

        If a feed and date in ``replacing`` has no curve, its previously published files are emptied.
        """
        data_df = conform_to_template(
            curves_df, self.template, [*FEED_DATE_KEYS, "tenor"], self.spec
        )
        context_df = daily_context(curves_df, self.catalog, self.spec)
        lines_df = to_csv_lines(
            self._with_path(data_df, DAILY_DATA), "tenor", self.template
        ).union(
            to_csv_lines(
                self._with_path(context_df, CONTEXT),
                "pos",
                ["entry_name", "href"],
                header=False,
            )
        )
        empty_files_df = (
            None
            if replacing is None
            else self._blank_files(replacing.select(*FEED_DATE_KEYS).distinct())
        )
        write_text_files(
            lines_df,
            [f"{root}/{DAILY_FOLDER}" for root in self.destinations],
            blanks=empty_files_df,
        )

    def publish_history(self, history_df: DataFrame, sort_keys: Sequence[str]) -> None:
        """Overwrite all histories and their context. ``sort_keys`` must start with the feed ID.

        The history is sorted and staged once. The previous version remains until every destination has a copy.
        """
        spark = history_df.sparkSession
        data_writer = self._history_writer(
            conform_to_template(history_df, self.template, sort_keys, self.spec),
            sort_keys,
            header=True,
        )
        context_df = history_context(history_df, self.catalog, self.spec)
        context_writer = self._history_writer(
            context_df, ["feed_id", "pos"], header=False
        )
        with Scratch() as scratch:
            staging_dir = str(scratch.folder(spark))
            writers = {HISTORY_DATA: data_writer, CONTEXT: context_writer}
            run_concurrently(
                spark,
                *(
                    partial(writer.csv, f"{staging_dir}/{section}")
                    for section, writer in writers.items()
                ),
            )
            targets = [f"{root}/{self.history_name}" for root in self.destinations]
            header = (
                self._header() if self.history_per_feed else self._header("feed_id")
            )
            install_parts(
                spark,
                staging_dir,
                targets,
                {HISTORY_DATA: header.encode(), CONTEXT: b""},
            )

    def _header(self, *extra_cols: str) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerow([*self.template, *extra_cols])
        return buffer.getvalue()

    def _blank_files(self, dates_df: DataFrame) -> DataFrame:
        data_df, context_df = (
            self._with_path(dates_df, section).select("path", F.lit(text).alias("text"))
            for section, text in ((DAILY_DATA, self._header()), (CONTEXT, ""))
        )
        return data_df.union(context_df)

    def _with_path(self, df: DataFrame, section: str) -> DataFrame:
        file_name = unversioned_name("snapshot_date", F.lit(self.label), F.lit("csv"))
        return df.withColumn(
            "path", F.format_string(f"feed_id=%s/{section}/%s", "feed_id", file_name)
        )

    def _history_writer(
        self, df: DataFrame, sort_keys: Sequence[str], header: bool
    ) -> DataFrameWriter:
        """Build a sorted writer. Range partitioning splits a large feed into files whose names follow the sort order."""
        output_cols = [
            quoted_col(column) for column in df.columns if column not in sort_keys
        ]
        sorted_df = df.orderBy(*sort_keys).select(*output_cols, "feed_id")
        writer = sorted_df.write.options(header=header, **_VERBATIM_CSV_OPTIONS)
        return writer.partitionBy("feed_id") if self.history_per_feed else writer
