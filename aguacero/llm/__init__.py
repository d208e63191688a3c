"""Operators that prepare text corpora for training language models.

The functions that run in Python workers travel with each job by value, so
executors need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
