"""Generic DataFrame transformations for splitting, coalescing and renaming columns."""

import re
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenorline.functions.numbers import nan_to_null
from tenorline.spec import DEFAULT_SPEC, CurveSpec


class TemplateError(ValueError):
    """Raised when a template requires a column that is not available."""


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain dots, spaces or brackets."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown through it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse the same text twice. Generator output is not inlined.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))


def split_column(
    df: DataFrame,
    source: str,
    names: Sequence[str],
    parser: Callable[[Column], Column],
    keep_source: bool = False,
) -> DataFrame:
    """Parse ``source`` into a struct with ``parser`` and replace it with the fields, as ``names``."""
    parsed_df = df.withColumn("_parts", parser(quoted_col(source)))
    fields = parsed_df.schema["_parts"].dataType.names
    if len(fields) != len(names):
        raise ValueError(
            f"The parser gives {len(fields)} fields for {len(names)} columns"
        )
    part_cols = {name: F.col("_parts")[field] for name, field in zip(names, fields)}
    cols_to_drop = [] if keep_source or source in names else [source]
    return parsed_df.withColumns(part_cols).drop("_parts", *cols_to_drop)


def split_column_by_value(
    df: DataFrame,
    source: str,
    names: Sequence[str],
    parser: Callable[[str], Sequence[str | None] | None],
    keep_source: bool = False,
) -> DataFrame:
    """Split a column like ``split_column``, using a Python parser in an Arrow UDF.

    ``parser`` returns one string per name, or None to set all of them to null. It is called once per
    distinct value in each Arrow batch and never receives a null.
    """
    fields = [f"part_{i}" for i in range(len(names))]
    parts_type = pa.struct([(field, pa.string()) for field in fields])

    @F.arrow_udf(", ".join(f"{field} string" for field in fields))
    def parse(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        parsed = (parser(value) for value in encoded.dictionary.to_pylist())
        parts = pa.array(
            [None if part is None else tuple(part) for part in parsed], parts_type
        )
        return pa.StructArray.from_arrays(parts.take(encoded.indices).flatten(), fields)

    return split_column(df, source, names, parse, keep_source)


def coalesce_columns(
    df: DataFrame, groups: Mapping[str, str | Sequence[str]], keep_sources: bool = False
) -> DataFrame:
    """Coalesce each group of columns into its first value that is neither null nor NaN.

    ``groups`` maps an output name to a list of columns, or to a regular expression that is searched
    for in the column names. All groups are resolved against the input columns, so they may overlap.
    """
    dtypes = dict(df.dtypes)
    sources = {
        name: (
            [c for c in dtypes if re.search(group, c)]
            if isinstance(group, str)
            else list(group)
        )
        for name, group in groups.items()
    }
    if empty_groups := [name for name, columns in sources.items() if not columns]:
        raise ValueError(f"No columns to coalesce into {empty_groups}")

    def normalize_nan(column: str) -> Column:
        is_float = dtypes.get(column) in ("double", "float")
        return nan_to_null(quoted_col(column)) if is_float else quoted_col(column)

    coalesced_df = df.withColumns(
        {name: F.coalesce(*map(normalize_nan, c)) for name, c in sources.items()}
    )
    source_cols = {column for columns in sources.values() for column in columns}
    return (
        coalesced_df
        if keep_sources
        else coalesced_df.drop(*(source_cols - set(groups)))
    )


def resolve_template_sources(
    template: Sequence[str],
    available_columns: Sequence[str],
    spec: CurveSpec = DEFAULT_SPEC,
) -> list[str]:
    """Return the curve column for each display name in the template.

    A missing column raises ``TemplateError`` instead of being filled with nulls.
    """
    column_by_name = {
        name: column
        for column, name in spec.display_names.items()
        if column in available_columns
    }
    if missing := [name for name in template if name not in column_by_name]:
        raise TemplateError(f"The curves have no column for {missing}")
    return [column_by_name[name] for name in template]


def conform_to_template(
    curves: DataFrame,
    template: Sequence[str],
    keys: Sequence[str] = (),
    spec: CurveSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Select ``keys`` and then the template's columns, in template order and with display names."""
    sources = resolve_template_sources(template, curves.columns, spec)
    return curves.select(*keys, *sources).toDF(*keys, *template)


def from_display_names(df: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Rename columns from their published display names back to their internal names."""
    column_by_name = {name: column for column, name in spec.display_names.items()}
    return df.toDF(*(column_by_name.get(name, name) for name in df.columns))
