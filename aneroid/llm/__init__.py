"""Operators that turn a large document corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Each operator selects only the columns it needs, so
extra columns never cause name collisions, and empty input produces an empty result. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
