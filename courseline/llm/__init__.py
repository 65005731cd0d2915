"""Operators that prepare a text corpus and its embeddings for training language models.

Documents are rows of `doc_id` and `text`; vectors are rows of `vec_id` and `embedding`. Each
operator selects only the columns it needs, so extra input columns never collide with its own.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
