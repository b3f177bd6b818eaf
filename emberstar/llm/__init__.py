"""Corpus preparation for language-model training: filters, deduplication, scans and tokenizing.

Every module holds one operator that takes and returns DataFrames; :mod:`emberstar.llm.jobs`
applies them to whole tables.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their own code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
