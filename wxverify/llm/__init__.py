"""Operators that prepare text and vectors for training language models.

Every operator takes DataFrames and returns a DataFrame, partitions its work by
documents, lines, shingles or tiles, and reads only the columns it names, so
further columns in the input never clash with its own.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of these operators with them, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
