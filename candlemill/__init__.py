"""Candlemill: market data, technical factors and news on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so executors can run the array routines without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
