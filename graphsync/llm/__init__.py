"""Preparing text corpora for language-model training: filters, near duplicates, mixing.

Each module holds one operator with a general interface over a DataFrame of
texts; ``graphsync.llm.jobs`` applies them to a folder of stored tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
