"""Preparation of text corpora for training language models, as Spark jobs.

One module per operator; each takes DataFrames and column names. ``jobs`` applies the operators to
a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Python tasks receive the code of these modules with their functions, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
