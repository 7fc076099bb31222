"""Text corpus preparation for language-model training: filtering, deduplication, sharding and tokenisation.

Operators read a ``text`` column and, when comparing documents, a bigint ``doc_id``. Each returns one row per
input row, with its result columns added. Result columns overwrite input columns of the same name; all
other columns pass through. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
