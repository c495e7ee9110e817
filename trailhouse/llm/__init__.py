"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, mix, score, search and tokenize documents. Spark handles
partitioning, aggregation and joins; NumPy and Arrow process size-bounded batches inside tasks.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
