"""Operators that turn web pages, documents and embeddings into training data.

Nothing else in the library depends on this subpackage. Its task code is pickled by value and
shipped with each job, so executors need NumPy and PyArrow installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
