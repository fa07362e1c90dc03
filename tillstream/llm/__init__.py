"""Text corpus preparation for language model training: scoring, deduplication, cleaning and mixing.

The operators take DataFrames of documents with `doc_id` and `text` columns. They read no other columns
unless documented, and treat null text as empty. IDs may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
