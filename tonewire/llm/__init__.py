"""Corpus preparation for language model training: cleaning, deduplication and mixing.

Nothing else in the library depends on this package. Its operators take and return DataFrames and
read only the columns listed in their docstrings. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
