"""Operators for preparing text corpora for language-model training.

Filtering, near-duplicate search, secret and personal-data handling, source
mixing, sharding, archiving, search, tokenising and packing. Nothing else in
the library imports this subpackage. Task functions are shipped to executors by
value, so executors need the third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
