"""Operators that prepare a text corpus for training language models.

Spark handles partitioning, shuffles and joins; NumPy and Arrow process bounded batches within
tasks. The task code is pickled by value with each job, so executors need its third-party
dependencies installed but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
