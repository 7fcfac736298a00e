"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, scan, format and tokenize DataFrames of documents, chats and
page captures. ``jobs`` applies them to the tables in a data directory. Nothing else in the library
depends on this package.

Unless documented otherwise, an operator reads only the columns it names, treats null text as
empty, returns one row per input row, and returns no rows for an empty table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
