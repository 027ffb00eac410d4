"""NumPy kernels that run inside Spark tasks, each on a bounded subset of the data.

Spark handles partitioning (see `operators`); no kernel runs on a full table. The code is pickled
by value with each job, so executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
