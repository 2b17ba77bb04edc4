"""Executor-side kernels that process bounded-size batches of a corpus.

These modules are pickled by value with each task, so executors need their third-party dependencies installed but
not this library. Kernels must therefore import nothing from this library except other kernels.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
