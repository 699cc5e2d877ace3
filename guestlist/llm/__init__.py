"""Text corpus preprocessing for language model training.

Each operator is a function over DataFrames; `guestlist.llm.queries` runs each one against a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
