"""NumPy and Arrow code that runs inside tasks, on one row, file or bounded block at a time.

It travels to the executors with the tasks, so they needn't have this package installed. For
that to hold, these modules import nothing of the package but each other.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
