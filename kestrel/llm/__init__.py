"""Operators for preparing language-model training text, one module per operator.

Functions that run in Spark's Python workers are sent by value, so executors
need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
