"""Text corpus preparation for language-model training: scoring, filtering, mixing and sharding.

Operators take a DataFrame of documents, by default with the columns ``doc_id`` and ``text``.
Each module documents how it handles nulls, empty and long texts, ties, duplicates and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
