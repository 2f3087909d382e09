"""Fitting and applying models on DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle the few worker-side functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
