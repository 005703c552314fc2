"""Operators that prepare a text corpus for training a language model.

* filters: ``language``, ``quality``, ``urls``
* deduplication: ``simhash``, ``substrings``
* vector search: ``exact_search``, ``forest_search``
* model input: ``bpe``, ``chat``, ``packing``

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so they ship with each task and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
