"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function that takes DataFrames and returns
DataFrames, and a ``run_*`` function that applies it to the stored tables of a
data folder.  Text is processed whole and in Arrow batches; what tasks exchange
goes through Spark shuffles.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors by value, so nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
