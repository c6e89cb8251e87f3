"""Write one CSV file per collection run, unioning its page tables by column name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.csv_text import to_record
from tenorline.keys import RUN_KEYS
from tenorline.operators.pages import align_tables, get_run_columns
from tenorline.sinks.text_files import write_text_files


def write_run_files(
    tables: DataFrame,
    runs: DataFrame,
    stamps: Mapping[str, Column],
    folder: str,
    replace: bool,
) -> None:
    """Write each run to its ``path`` with the product ID, the page columns, then the ``stamps`` metadata columns.

    A run with no rows still gets a header-only file, which reserves its file name.
    """
    files_df = runs.select(*RUN_KEYS, "path").join(
        get_run_columns(tables), list(RUN_KEYS), "left"
    )
    files_df = files_df.withColumn("col_names", F.coalesce("col_names", F.array()))
    header_names = F.concat(F.lit(["Metric ID"]), "col_names", F.lit(list(stamps)))
    headers_df = files_df.select(
        "path", F.lit(None).alias("position"), to_record(header_names).alias("text")
    )

    def format_record(cells: Column) -> Column:
        return to_record(F.concat(F.array("metric_id"), cells, "stamps"))

    pages_df = align_tables(
        tables.withColumn("stamps", F.array(*stamps.values())), files_df
    ).select(
        "path",
        F.struct("collected_at", "capture_id").alias("position"),
        F.array_join(F.transform("body", format_record), "").alias("text"),
    )
    write_text_files(headers_df.unionByName(pages_df), [folder], replace)
