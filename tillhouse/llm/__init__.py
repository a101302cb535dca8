"""Prepare text corpora for language-model training: filtering, deduplication, search, mixing and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Null text is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that Python workers do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
