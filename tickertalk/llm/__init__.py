"""Operators that prepare text corpora for language-model training.

Spark handles partitioning and shuffling; within each task, NumPy and Arrow process one bounded batch
at a time. The rest of the library does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
