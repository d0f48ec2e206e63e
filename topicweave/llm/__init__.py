"""Operators that prepare text for training language models, each usable on any DataFrame.

Every module holds one operator and the query that applies it to a folder of tables. All
operators take column names, ignore other columns, and give nulls, empty texts, repeated rows
and empty tables a defined result, stated in their docstrings.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with their tasks, so that executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
