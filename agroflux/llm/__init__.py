"""Preparing text corpora for language models: filters, dedup, licences, tokens, shards.

Each module holds one operator over a table of documents; ``jobs`` applies
them to the stored tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions are sent to Python workers with their code, so those need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
