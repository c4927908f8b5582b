"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with `doc_id bigint` and `text string` columns. Unless documented otherwise, an operator
preserves all input rows and columns, and overwrites any column that has the same name as one of its outputs.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
