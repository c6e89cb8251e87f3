"""Specification of a published forward curve: products, units, column names and completeness rule."""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass, replace

GALLONS_PER_BARREL = 42

# Key and metadata columns carried alongside the curve columns. Product columns must not use these names.
_RESERVED_COLUMNS = frozenset(
    "feed_id snapshot_date version_no tenor row_pos origin path updated updated_time_24 file_id curve_file_id"
    " file_name modified_at col_names extension status fingerprint missing_names extra_names".split()
)


@dataclass(frozen=True)
class Product:
    """A quoted product with its own price column. ``metric_id`` is None for products added by a template."""

    metric_id: str | None
    column: str
    display_name: str


@dataclass(frozen=True)
class Conversion:
    """A unit conversion that derives a price column by dividing ``source`` by ``divisor``."""

    source: str
    divisor: float
    column: str
    display_name: str


@dataclass(frozen=True)
class CurveSpec:
    """The column layout of a curve. The defaults describe the six standard energy products."""

    # Each product's source metric ID, internal column name and published display name.
    products: tuple[Product, ...] = (
        Product("Brent", "brent", "Brent"),
        Product("Gasoline-RBOB", "gasoline_rbob", "Gasoline-RBOB"),
        Product("NYH ULSD-Heating Oil", "nyh_ulsd_heating_oil", "NYH ULSD-Heating Oil"),
        Product("USGC-HSFO", "usgc_hsfo_bbl", "USGC-HSFO (/bbl)"),
        Product("USGC-ULSD", "usgc_ulsd", "USGC-ULSD"),
        Product("WTI", "wti", "WTI"),
    )
    conversions: tuple[Conversion, ...] = (
        Conversion("usgc_hsfo_bbl", GALLONS_PER_BARREL, "usgc_hsfo", "USGC-HSFO"),
    )
    # A curve row is complete when all of these prices are present.
    required_prices: tuple[str, ...] = ("wti", "usgc_ulsd", "usgc_hsfo")
    source_label: str = "Exchange (Prior Settle)"
    # Only listed files whose name contains this are loaded into the history, unless the reader overrides it.
    published_extension: str = ".xlsx"
    # Whether to match products to columns by display name as well as by exact ``metric_id``.
    matches_display_names: bool = False

    def for_template(self, template: Sequence[str]) -> "CurveSpec":
        """Return a template-driven spec that adds each unrecognized template column as a product.

        Required prices that are missing from the template become optional.
        """
        new_products = []
        used_columns = {*_RESERVED_COLUMNS, *self.columns}
        for name in dict.fromkeys(template):
            if name not in self.display_names.values():
                column = _to_column_name(name)
                while column in used_columns:
                    column += "_"
                used_columns.add(column)
                new_products.append(Product(None, column, name))
        required = tuple(
            price
            for price in self.required_prices
            if self.display_names[price] in template
        )
        return replace(
            self,
            products=(*self.products, *new_products),
            required_prices=required,
            matches_display_names=True,
        )

    @property
    def quoted_columns(self) -> list[str]:
        return [product.column for product in self.products]

    @property
    def price_columns(self) -> list[str]:
        return self.quoted_columns + [
            conversion.column for conversion in self.conversions
        ]

    @property
    def display_names(self) -> dict[str, str]:
        """Mapping from each curve column to its published display name, in curve column order."""
        return {
            "lookup_key": "Lookup-Key",
            "month_label": "Month",
            "month_rank": "Month Rank",
            **{product.column: product.display_name for product in self.products},
            "updated_time_zone": "Updated Time Zone",
            "collected_date": "Collected Date",
            "updated_date": "Updated Date",
            "updated_time": "Updated Time",
            **{
                conversion.column: conversion.display_name
                for conversion in self.conversions
            },
        }

    @property
    def columns(self) -> list[str]:
        return list(self.display_names)


def _to_column_name(display_name: str) -> str:
    """Normalize a display name to ASCII snake_case, e.g. ``GASÓLEO, NORTE`` to ``gasoleo_norte``."""
    ascii_name = (
        unicodedata.normalize("NFKD", display_name)
        .encode("ascii", "ignore")
        .decode()
        .lower()
    )
    name = "_".join(re.findall("[a-z0-9]+", ascii_name))
    return name if name[:1].isalpha() else f"product_{name}"


DEFAULT_SPEC = CurveSpec()
