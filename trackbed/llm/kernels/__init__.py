"""NumPy and Arrow code that runs inside tasks, on one text or one bounded block at a time.

It travels to the executors with the tasks, and so imports nothing of the package but other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
