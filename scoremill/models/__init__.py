"""Random forests and boosted trees for the three credit classes, with tuning and evaluation.

Spark bins, merges, partitions and samples the rows and aggregates partial results; NumPy runs the
numeric computation on bounded batches. Models are independent of partitioning and batch size.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
