"""Spark jobs that build analytics, models and top-10 recommendations from a film viewing log."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle Arrow kernels by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
