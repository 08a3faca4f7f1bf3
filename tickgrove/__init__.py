"""Daily price forecasting for many tickers on Spark: ingest, features, per-ticker forests, audit and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
