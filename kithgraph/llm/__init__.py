"""Prepare text corpora for training: filtering, deduplication, mixing, packing and vector search.

Operators take a DataFrame of documents, vectors or conversation turns. They select the columns they need by
name, so extra columns never collide with internal ones. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
