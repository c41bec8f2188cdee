"""Corpus preparation for language model training: scanning, filtering, mixing and packing.

Spark partitions and shuffles the rows; NumPy and Arrow process one bounded batch at a time.
Operators read only the specified columns, so other columns may have any name.
IDs are integers. The input should be a materialised table, or a projection or filter of one:
a task retried after executor loss must see the same rows in the same order.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
