"""Operators that prepare a text corpus and its embeddings for training a language model.

Nothing else in the library imports this package. Its code is pickled by value and shipped with
each task, so the library does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
