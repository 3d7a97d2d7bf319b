"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and search.

The operators take a DataFrame of documents with ``doc_id`` and ``text``. Other columns are never
read, regardless of their names. Nothing else in hexmill depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need hexmill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
