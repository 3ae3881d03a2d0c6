"""NumPy kernels that run inside Spark tasks, on groups whose size is bounded by the operators."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
