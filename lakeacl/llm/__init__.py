"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface on DataFrames; ``queries`` applies
them to the tables of a folder. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with each job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
