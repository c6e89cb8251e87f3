"""Naming conventions for versioned files, columns, lookup keys and header fingerprints."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenorline.functions import ColumnOrName
from tenorline.spec import DEFAULT_SPEC, CurveSpec

_VERSIONED_NAME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d ~ [^~]+ ~ v\d{1,9}\.[A-Za-z0-9]+\z"


def parse_file_name(name: ColumnOrName) -> Column:
    """Parse ``<date> ~ <label> ~ v<n>.<ext>`` into a struct. All fields are null for invalid names."""
    label = F.substring_index(F.substring_index(name, " ~ ", 2), " ~ ", -1)
    version = F.substring_index(F.substring_index(name, " ~ v", -1), ".", 1)
    ext = F.substring_index(name, ".", -1)
    is_well_formed = F.regexp_like(name, F.lit(_VERSIONED_NAME_PATTERN))
    date = F.when(is_well_formed, F.substring_index(name, " ", 1)).try_cast("date")
    is_valid = date.isNotNull()
    return F.struct(
        date.alias("snapshot_date"),
        F.when(is_valid, label).alias("label"),
        F.when(is_valid, version.try_cast("int")).alias("version_no"),
        F.when(is_valid, ext).alias("ext"),
    )


def versioned_name(
    date: ColumnOrName, label: ColumnOrName, version: ColumnOrName, ext: ColumnOrName
) -> Column:
    return F.format_string("%s ~ %s ~ v%s.%s", iso_date(date), label, version, ext)


def unversioned_name(
    date: ColumnOrName, label: ColumnOrName, ext: ColumnOrName
) -> Column:
    """Build a file name without a version, for files that are overwritten on rerun."""
    return F.format_string("%s %s.%s", label, iso_date(date), ext)


def folder_extension(folder: ColumnOrName) -> Column:
    """Extract the file extension from a folder name, e.g. ``csv`` from ``outputs_csv``."""
    return F.substring_index(folder, "_", -1)


def iso_date(date: ColumnOrName) -> Column:
    return F.to_date(date).cast("string")


def lookup_key(collected_date: ColumnOrName, tenor: Column) -> Column:
    """Build a history row's spreadsheet lookup key, e.g. ``2024-01-05 - 3``. Null if the date is null."""
    return F.concat(iso_date(collected_date), F.lit(" - "), tenor.cast("string"))


def normalize_name(name: ColumnOrName) -> Column:
    """Convert a header to a snake_case field name, e.g. ``Hi / Low Limit`` to ``hi_low_limit``."""
    underscore = F.lit("_")
    return F.replace(
        F.replace(F.lower(name), F.lit(" "), underscore), F.lit("_/_"), underscore
    )


def display_name(metric_id: ColumnOrName, spec: CurveSpec = DEFAULT_SPEC) -> Column:
    """Return a product's published column name from the spec, falling back to its upper-cased id."""
    # The UNICODE collation upper-cases using the root locale, regardless of the executor's locale.
    upper_id = F.collate(F.upper(F.collate(metric_id, "UNICODE")), "UTF8_BINARY")
    map_args = [
        arg
        for p in spec.products
        if p.metric_id
        for arg in (p.metric_id.upper(), p.display_name)
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, map_args)), upper_id), upper_id
    )


def schema_fingerprint(column_names: ColumnOrName) -> Column:
    """Return an order-sensitive MD5 hash of a header's column names."""
    return F.md5(F.array_join(column_names, "~", ""))
