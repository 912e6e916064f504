"""patchframe: Spark jobs that turn multi-band image patch archives into ML datasets.

Functions take and return DataFrames. Python code that runs inside tasks
(raster codecs, Arrow batch functions) is shipped with the task itself, so the
executors need PySpark, NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
