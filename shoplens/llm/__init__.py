"""Operators that prepare text for training language models.

Each module holds one operator as functions from DataFrames to DataFrames;
``jobs`` applies them to the tables of a lake folder. ``words`` has the
vectorised tokenising and hashing that the Arrow-batched operators share.
"""

import sys

from pyspark import cloudpickle

# Tasks get these modules' functions with their code, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
