"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator returns one row per input row, including duplicates,
and preserves all input columns except those replaced by an output column of the same name. Each
individual text must fit in a task's memory, but groups of rows do not need to.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
