"""Build commodity futures forward curves and price history from stored quote pages on Spark."""

import sys

from pyspark import cloudpickle

from tenorline.spec import DEFAULT_SPEC, Conversion, CurveSpec, Product

__all__ = ["DEFAULT_SPEC", "Conversion", "CurveSpec", "Product"]

# Pickle the few executor-side functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
