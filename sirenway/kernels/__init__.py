"""Small NumPy kernels that run inside Spark tasks on bounded chunks of data.

They are pickled by value with the task, so executors need NumPy, pandas and PyArrow but not this library. For that
reason they must not import from other `sirenway` packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
