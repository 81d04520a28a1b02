"""Operators that prepare a text corpus for language model training. See this package's README.md for an overview.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they specify,
so extra columns can have any name. Functions that filter or rewrite documents pass extra columns through.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
