"""Arrow and NumPy kernels that the corpus operators run on bounded batches inside tasks.

The package is pickled by value with each job, so executors do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
