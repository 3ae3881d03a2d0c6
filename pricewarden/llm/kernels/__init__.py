"""Small NumPy and Arrow routines that run inside Spark tasks."""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need their dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
