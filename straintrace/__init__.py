"""Trace bacterial samples to their place of origin from k-mer counts, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the NumPy kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
