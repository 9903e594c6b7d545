"""Preparing text corpora for language-model training.

One module per operator; ``queries`` applies each to the tables of a corpus folder.
Operators take and return DataFrames and leave their inputs' other columns alone.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that run them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
