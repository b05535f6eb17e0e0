"""Operators that turn a raw text corpus into training data for language models.

Documents are DataFrames with a bigint ``doc_id`` column and a ``text`` column. An id identifies one
document, so rows that share an id are treated as duplicates. Operators read only the columns they
need, so tables may have additional columns. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
