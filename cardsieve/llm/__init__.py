"""Text corpus preparation for training: archives, filtering, deduplication, mixing and sharding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Added
columns overwrite input columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
