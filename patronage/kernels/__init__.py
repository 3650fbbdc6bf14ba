"""NumPy kernels that run on executors, for formulas with no built-in Spark SQL function.

These modules import nothing else from the library and are pickled by value with the calling task,
so executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
