"""Credit scoring on Spark: features, scorecards, models and monitoring built on merchant sales data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
