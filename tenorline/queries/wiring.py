"""Input and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.curves import build_curves_for_snapshots
from tenorline.operators.history import stack_history
from tenorline.operators.manifest import get_listed_snapshots
from tenorline.operators.quotes import build_settlements
from tenorline.operators.schema_checks import check_schemas, filter_valid_files
from tenorline.session import new_shared_folder
from tenorline.sinks.publisher import Publisher
from tenorline.sinks.store import Store
from tenorline.sources.tables import Tables

DESTINATIONS = ("published", "mirror")


def open_store(spark: SparkSession, out_dir: str | None) -> Store:
    return Store(spark, str(out_dir) if out_dir else new_shared_folder(spark, "output"))


def get_destinations(store: Store) -> list[str]:
    return [store.path(name) for name in DESTINATIONS]


def build_publisher(tables: Tables, store: Store) -> Publisher:
    """Build a publisher that writes to both destinations inside the store."""
    return Publisher(get_destinations(store), tables.template, tables.catalog_entries)


def read_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_settlements(Tables(spark, data_dir).quote_rows)


def read_valid_curve_files(tables: Tables) -> DataFrame:
    return filter_valid_files(check_schemas(tables.curve_files, tables.template))


def build_published_history(tables: Tables) -> DataFrame:
    return stack_history(read_valid_curve_files(tables), tables.curve_rows)


def build_listed_curves(tables: Tables) -> DataFrame:
    """Build the curves that a backfill would publish."""
    return build_curves_for_snapshots(
        tables.quote_rows, get_listed_snapshots(tables.folder_listing)
    )
