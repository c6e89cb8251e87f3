"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenorline.queries import (
    analytics,
    collection,
    models,
    publishing,
    quality,
    quotes,
    streams,
)

_MODULES = (collection, quotes, publishing, streams, quality, analytics, models)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
