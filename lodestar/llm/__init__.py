"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies
them to the corpus tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Task code is sent to executors by value, so they need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
