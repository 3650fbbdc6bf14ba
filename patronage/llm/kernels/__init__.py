"""Executor-side kernels, each of which processes a bounded chunk of data.

These modules import nothing else from the package and are pickled by value with the calling task,
so executors need the third-party libraries installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
