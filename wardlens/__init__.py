"""Intensive-care time series on Spark: daily panels, cohorts, risk models and explanations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle batch functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
